"""Ranked search for words over bit-sliced Bloom signatures.

An index row is a segment: a few hundred documents with about as many terms.
Each document has a signature, a Bloom filter of its terms, and the segment keeps
the signatures in slices: for every bit, a bitmap of the documents that have it set. A
term that occurs twice, three times and so on sets further bits, so the slices
also tell how often it may occur. They never miss a term but may report
one too many, hence the weighted sum of a query's slices is an upper bound of each
document's score. The documents with the highest bounds are scored exactly; only
those whose bound reaches the last place found in this way can still be among the best,
and all of them are scored from their texts.

A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for N documents, df of
which hold it. It adds ``weight * (1e9 tf div (1000 tf + 8 m))`` to a document where it
occurs tf times; ``m = 10 + 90 n N div L`` grows with the document's n terms against
the mean L / N. All of it is integer arithmetic, so scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.text_arrays import column_bytes, count_equal, lower_ascii, mix, prefix_hash, span_hash, spans, steps
from marketloom.session import work_path

# Letters and digits, and every character beyond ASCII.
WORD = np.zeros(256, dtype=bool)
WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# A term sets bits of its own for each of these numbers of occurrences that it reaches.
LEVELS = (1, 2, 3, 5, 9)
HASHES = 3
BITS_PER_KEY = 12
# Documents in a segment, and bits in all its signatures; only a document that is longer still has more.
SEGMENT_DOCUMENTS = 512
SEGMENT_BITS = 1 << 24
STEP_BYTES = 8 << 20
# Queries are searched in blocks of about so many terms.
BLOCK_TERMS = 1 << 14
BLOCK_QUERIES = 1 << 10
# Documents per query that are scored first, to learn what score the last place takes.
FIRST_SCORED = 30

INDEX = (
    "doc_ids array<bigint>, sizes array<bigint>, width int, slices binary, n_docs long, n_terms long, "
    "terms array<bigint>, holders array<bigint>"
)


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and number of occurrences of every text's distinct terms."""
    data, offsets = column_bytes(column)
    first, last, owner = spans(WORD[data], offsets)
    return count_equal(span_hash(prefix_hash(lower_ascii(data)), first, last), owner)


def _places(keys: np.ndarray, width: int) -> list[np.ndarray]:
    """The bits that each key sets in a signature of ``width`` bits."""
    parts = (keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF), (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32))
    return [((part * np.uint64(width)) >> np.uint64(32)).astype(np.int64) for part in parts]


def _level_keys(terms: np.ndarray, level: int) -> np.ndarray:
    return mix(terms + np.uint64(level))


def _segments(step: pa.RecordBatch) -> Iterator[dict]:
    """The index rows of some documents; the first one also has their vocabulary."""
    owner, terms, counts = text_terms(step.column("text"))
    if not len(terms):
        return
    size = np.bincount(owner, weights=counts, minlength=step.num_rows).astype(np.int64)
    reached = [np.flatnonzero(counts >= level) for level in LEVELS]
    keys = np.concatenate([_level_keys(terms[at], level) for at, level in zip(reached, LEVELS, strict=True)])
    holder = np.concatenate([owner[at] for at in reached])
    held = np.bincount(holder, minlength=step.num_rows)
    # Documents with like numbers of keys share a width that suits them.
    texts = np.flatnonzero(held)
    texts = texts[np.argsort(held[texts], kind="stable")]
    like = np.floor(np.log(held[texts]) / np.log(1.5))
    by_text = np.argsort(holder, kind="stable")
    ends = np.cumsum(held)
    vocabulary, holders = np.unique(terms, return_counts=True)
    doc_ids = step.column("doc_id").to_numpy()
    begin = 0
    while begin < len(texts):
        alike = begin + int(np.searchsorted(like[begin:], like[begin], side="right"))
        width = BITS_PER_KEY * int(held[texts[alike - 1]])
        end = min(alike, begin + max(8, min(SEGMENT_DOCUMENTS, SEGMENT_BITS // width)))
        own = texts[begin:end]
        grid = np.zeros((width, len(own)), dtype=bool)
        at = np.concatenate([by_text[ends[t] - held[t] : ends[t]] for t in own])
        document = np.repeat(np.arange(len(own)), held[own])
        for place in _places(keys[at], width):
            grid[place, document] = True
        yield {
            "doc_ids": doc_ids[own],
            "sizes": size[own],
            "width": width,
            "slices": np.packbits(grid, axis=1).tobytes(),
            "n_docs": len(own),
            "n_terms": int(size[own].sum()),
            "terms": vocabulary.view(np.int64),
            "holders": holders,
        }
        vocabulary, holders = vocabulary[:0], holders[:0]
        begin = end


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the signatures of all whole texts to ``path`` and return the index.

    ``docs`` has doc_id and text; other columns are ignored. Rows without a
    doc_id or without a term are left out.
    """
    numbers = pa.list_(pa.int64())
    kinds = {"doc_ids": numbers, "sizes": numbers, "width": pa.int32(), "slices": pa.binary(), "n_docs": pa.int64()}
    schema = pa.schema(list((kinds | {"n_terms": pa.int64(), "terms": numbers, "holders": numbers}).items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch, "text", STEP_BYTES):
                for row in _segments(step):
                    yield pa.RecordBatch.from_pylist([row], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    rows.mapInArrow(run, INDEX).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class QueryBlock:
    """Some queries: their terms with weights, and the query of each term; small enough for every task."""

    def __init__(self, pairs: pa.Table, index: DataFrame):
        pairs = pairs.sort_by([("query", "ascending"), ("term", "ascending")])
        self.queries, query = np.unique(pairs.column("query").to_numpy(), return_inverse=True)
        self.terms, self.term = np.unique(pairs.column("term").to_numpy().view(np.uint64), return_inverse=True)
        self.starts = np.flatnonzero(np.diff(query, prepend=-1))
        self.query = query
        total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        self.n_docs, self.n_terms = (int(x or 0) for x in total)
        holders = self._holders(index)
        odds = (2 * self.n_docs + 2) / (2 * holders + 1)
        self.weights = np.array([math.floor(1000 * math.log(x)) for x in odds], dtype=np.int64)

    def _holders(self, index: DataFrame) -> np.ndarray:
        """How many documents hold each term."""
        wanted = self.terms

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(wanted), dtype=np.int64)
            for batch in batches:
                terms = batch.column("terms").flatten().to_numpy().view(np.uint64)
                at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
                hit = wanted[at] == terms
                np.add.at(total, at[hit], batch.column("holders").flatten().to_numpy()[hit])
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

        counted = index.select("terms", "holders").mapInArrow(run, "term long, n long")
        found = counted.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        holders = np.zeros(len(wanted), dtype=np.int64)
        holders[found.column("term").to_numpy()] = found.column("n").to_numpy()
        return holders

    def gain(self, occurrences: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to documents of ``sizes`` terms, by its number of occurrences."""
        m = 10 + (90 * sizes * self.n_docs) // self.n_terms
        return (1_000_000_000 * occurrences) // (1000 * occurrences + 8 * m)

    def bounds(self, segment: dict) -> np.ndarray:
        """An upper bound of every query's score (rows) in every document of a segment (columns)."""
        sizes = np.array(segment["sizes"], dtype=np.int64)
        slices = np.frombuffer(segment["slices"], np.uint8).reshape(segment["width"], -1)
        total = np.zeros((len(self.queries), len(sizes)))
        before, held = np.zeros(len(sizes), dtype=np.int64), None
        terms = np.arange(len(self.terms))  # those that some document may hold so often
        for level, more in zip(LEVELS, [*(x - 1 for x in LEVELS[1:]), None], strict=True):
            first, *others = _places(_level_keys(self.terms[terms], level), segment["width"])
            having = slices[first]
            for place in others:
                having &= slices[place]
            if held is not None:
                having &= held
            some = having.any(axis=1)
            terms, held = terms[some], having[some]
            if not len(terms):
                break
            place = np.full(len(self.terms), -1)
            place[terms] = np.arange(len(terms))
            pairs = np.flatnonzero(place[self.term] >= 0)
            starts = np.flatnonzero(np.diff(self.query[pairs], prepend=-1))
            bits = np.unpackbits(held, axis=1, count=len(sizes))[place[self.term[pairs]]]
            sums = np.add.reduceat(bits * self.weights[self.term[pairs]].astype(float)[:, None], starts, axis=0)
            gain = self.gain(sizes if more is None else np.minimum(more, sizes), sizes)
            total[self.query[pairs[starts]]] += sums * (gain - before)
            before = gain
        return total

    def highest(self, index: DataFrame, n: int) -> DataFrame:
        """query and doc_id of the ``n`` documents with the highest bounds of each query."""
        block = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = np.zeros((len(block.queries), n))
            ids = np.zeros((len(block.queries), n), dtype=np.int64)
            for segment in _rows(batches):
                bounds = np.concatenate([best, block.bounds(segment)], axis=1)
                own = np.broadcast_to(np.array(segment["doc_ids"]), (len(ids), len(segment["doc_ids"])))
                top = np.argpartition(-bounds, n - 1, axis=1)[:, :n]
                best = np.take_along_axis(bounds, top, axis=1)
                ids = np.take_along_axis(np.concatenate([ids, own], axis=1), top, axis=1)
            query, place = np.nonzero(best)
            columns = [block.queries[query], ids[query, place], best[query, place]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query", "doc_id", "bound"])

        found = index.select("doc_ids", "sizes", "width", "slices").mapInArrow(run, "query long, doc_id long, bound double")
        return _first_rows(found, n, "bound").select("query", "doc_id")

    def reaching(self, index: DataFrame, least: np.ndarray) -> DataFrame:
        """query and doc_id of all documents whose bound is at least the query's ``least``."""
        block = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _rows(batches):
                query, place = np.nonzero(block.bounds(segment) >= least[:, None])
                columns = [block.queries[query], np.array(segment["doc_ids"], dtype=np.int64)[place]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query", "doc_id"])

        return index.select("doc_ids", "sizes", "width", "slices").mapInArrow(run, "query long, doc_id long")

    def scores(self, docs: DataFrame, wanted: DataFrame) -> DataFrame:
        """query, doc_id and exact score above 0 of the ``wanted`` pairs, from the whole texts."""
        block, path = self, work_path(docs.sparkSession, "search-candidates")
        asked = wanted.groupBy("doc_id").agg(F.collect_set("query").alias("asked"))
        asked.write.parquet(path)  # its size then tells Spark how to join it

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for step in steps(batch, "text"):
                    yield block.score_texts(step)

        found = docs.join(docs.sparkSession.read.parquet(path), "doc_id").select("doc_id", "text", "asked")
        return found.mapInArrow(run, "query long, doc_id long, score long")

    def score_texts(self, step: pa.RecordBatch) -> pa.RecordBatch:
        owner, terms, counts = text_terms(step.column("text"))
        sizes = np.bincount(owner, weights=counts, minlength=step.num_rows).astype(np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == terms)
        gains = self.weights[at[hit]] * self.gain(counts[hit], sizes[owner[hit]])
        edges = np.searchsorted(owner[hit], np.arange(step.num_rows + 1))
        doc_ids, asked = step.column("doc_id").to_numpy(), step.column("asked").to_pylist()
        columns = ([], [], [])
        for text, (begin, end) in enumerate(zip(edges, edges[1:], strict=False)):
            gained = np.zeros(len(self.terms), dtype=np.int64)
            gained[at[hit[begin:end]]] = gains[begin:end]
            total = np.add.reduceat(gained[self.term], self.starts)
            own = np.searchsorted(self.queries, asked[text])
            own = own[total[own] > 0]
            for values, more in zip(columns, (self.queries[own], np.full(len(own), doc_ids[text]), total[own]), strict=True):
                values.append(more)
        flat = [pa.array(np.concatenate([np.zeros(0, np.int64), *values])) for values in columns]
        return pa.RecordBatch.from_arrays(flat, ["query", "doc_id", "score"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


def _first_rows(found: DataFrame, n: int, by: str) -> DataFrame:
    """The first ``n`` rows of each query, the greatest ``by`` first and then the smallest doc_id, with their ``rank``."""
    order = Window.partitionBy("query").orderBy(F.desc(by), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _query_terms(queries: DataFrame) -> DataFrame:
    """query (a number), item_id and term of each query's distinct terms, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch, "text"):
                owner, terms, _counts = text_terms(step.column("text"))
                columns = [step.column("item_id").take(pa.array(owner)), pa.array(terms.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "term"])

    rows = queries.select("item_id", "text").where("item_id is not null and text is not null")
    terms = rows.mapInArrow(run, f"item_id {rows.schema['item_id'].dataType.simpleString()}, term long").distinct()
    # One short row for each query is numbered, not its terms.
    sizes = terms.groupBy("item_id").agg(F.count("*").alias("n"))
    order = Window.orderBy("item_id")
    before = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    number = F.row_number().over(order).cast("long")
    block = F.struct(F.expr(f"before div {BLOCK_TERMS}"), F.expr(f"query div {BLOCK_QUERIES}"))
    numbered = sizes.select("item_id", number.alias("query"), before.alias("before"))
    return terms.join(numbered.select("item_id", "query", F.xxhash64(block).alias("block")), "item_id")


def search(docs: DataFrame, queries: DataFrame, index: DataFrame, places: int = 10) -> DataFrame:
    """The ``places`` documents that score highest for each query.

    ``queries`` has item_id and text, ``docs`` doc_id and text, and ``index`` is that of
    ``write_index`` for the same documents. Returns item_id, rank (from 1), doc_id
    and score: only scores above 0, equal ones by doc_id. A null or empty query
    finds nothing. Rows of ``queries`` with the same item_id are one query; rows of
    ``docs`` with the same doc_id are ranked on their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    terms_path, found_path = work_path(spark, "search-terms"), work_path(spark, "search-results")
    _query_terms(queries).write.partitionBy("block").parquet(terms_path)
    terms = spark.read.schema(f"item_id {queries.schema['item_id'].dataType.simpleString()}, term long, query long, block long").parquet(terms_path)
    spark.createDataFrame([], "query long, doc_id long, score long, rank int").write.parquet(found_path)
    for row in terms.select("block").distinct().toLocalIterator():
        block = QueryBlock(terms.where(F.col("block") == row.block).select("query", "term").toArrow(), index)
        if not block.n_docs:
            continue
        first = _first_rows(block.scores(docs, block.highest(index, max(places, FIRST_SCORED))), places, "score")
        last = first.where(F.col("rank") == places).select("query", "score").toArrow()
        least = np.ones(len(block.queries))
        least[np.searchsorted(block.queries, last.column("query").to_numpy())] = last.column("score").to_numpy()
        best = _first_rows(block.scores(docs, block.reaching(index, least)), places, "score")
        best.select("query", "doc_id", "score", "rank").write.mode("append").parquet(found_path)
    found = spark.read.parquet(found_path).join(terms.select("query", "item_id").distinct(), "query")
    return found.select("item_id", "rank", "doc_id", "score")
