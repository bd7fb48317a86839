"""Documents whose sets of word shingles overlap, by an exact search over inverted lists.

Two documents link if their sets have a Jaccard similarity of 80 % or more.
Such sets share one of their first shingles in any order that all documents
keep to. Frequent shingles come last in it, so inverted lists over the first
ones are short and hold hardly any chance meetings. Documents that can link meet
in groups, where a search for T occurrences counts the overlaps: the short
inverted lists of a document are merged, and only what they leave possible is
looked up in the long ones.

Equal sets are one node from the start, and a group reports no more links than
it needs to connect its documents, so copies never become pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.components import components
from marketloom.llm.text_arrays import (
    SPACE,
    bound_batches,
    column_bytes,
    lower_ascii,
    mix,
    prefix_hash,
    span_hash,
    spans,
    steps,
    window_hash,
)
from marketloom.session import work_path

SHINGLE = 5
# Shingles whose frequency the common order knows; the others count as rare. Any number gives the same links.
KNOWN_FREQUENT = 1 << 17
# Shingles that a task gathers before it counts them.
COUNTED_AT_ONCE = 1 << 21
# Members of an inverted list that are paired one by one; longer lists meet as groups.
PAIRED_LIST = 32
# Documents of a group that one task compares; a larger group is split, and every two parts meet.
GROUP_PART = 2_000
# How much a lookup in a long list costs against a step of the merge.
PROBE_COST = 0.0085


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and their text numbers.

    A text of fewer than five words has one shingle of all its words.
    """
    data, offsets = column_bytes(column)
    first, last, owner = spans(~SPACE[data], offsets)
    words = span_hash(prefix_hash(lower_ascii(data)), first, last)
    windows = window_hash(words, SHINGLE)
    whole = np.flatnonzero(owner[: len(windows)] == owner[SHINGLE - 1 :]) if len(windows) else np.zeros(0, np.int64)
    found, owners = [windows[whole]], [owner[whole]]
    counts = np.bincount(owner, minlength=len(column))
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        if len(short):
            found.append(window_hash(words, size)[np.searchsorted(owner, short)])
            owners.append(short)
    tokens, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    new = np.append(True, (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1]))[: len(tokens)]
    return tokens[new], owner[new]


def nodes_of(tokens: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """A 64-bit number for each text that is the same for equal sets."""
    total = np.zeros(texts, dtype=np.uint64)
    np.add.at(total, owner, mix(tokens + np.uint64(1)))
    return mix(total).view(np.int64)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingles, the rarest of them first: at most ``KNOWN_FREQUENT``.

    Every document is counted. A task reports what it saw in two documents or
    more, which a frequent shingle is in nearly every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def often(gathered: list[np.ndarray]) -> pa.RecordBatch:
            seen, times = np.unique(np.concatenate(gathered), return_counts=True)
            twice = times > 1
            return pa.RecordBatch.from_arrays([pa.array(seen[twice].view(np.int64)), pa.array(times[twice])], ["token", "n"])

        gathered, held = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for step in steps(batch, "text"):
                gathered.append(shingle_sets(step.column("text"))[0])
                held += len(gathered[-1])
                if held > COUNTED_AT_ONCE:
                    yield often(gathered)
                    gathered, held = [np.zeros(0, np.uint64)], 0
        yield often(gathered)

    counts = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.where("n > 8").orderBy(F.desc("n"), "token").limit(KNOWN_FREQUENT).toArrow()
    return top.column("token").to_numpy()[::-1].astype(np.int64).view(np.uint64)


def first_shingles(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """doc_id, node, n (size of the set) and first: as many shingles as two linked sets can't both lack."""
    by_value = np.argsort(frequent)
    values = frequent[by_value]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch, "text"):
                tokens, owner = shingle_sets(step.column("text"))
                n = np.bincount(owner, minlength=step.num_rows)
                rank = np.zeros(len(tokens), dtype=np.int64)
                if len(values):
                    at = np.minimum(np.searchsorted(values, tokens), len(values) - 1)
                    rank = np.where(values[at] == tokens, by_value[at] + 1, 0)
                order = np.lexsort((tokens, rank, owner))
                place = np.arange(len(tokens)) - np.repeat(np.cumsum(n) - n, n)
                size = np.where(n > 0, n - (4 * n + 4) // 5 + 1, 0)
                kept = tokens[order][place < size[owner]]
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(size)]).astype(np.int32), pa.array(kept.view(np.int64))
                )
                node = pa.array(nodes_of(tokens, owner, step.num_rows), mask=n == 0)
                yield pa.RecordBatch.from_arrays(
                    [step.column("doc_id"), node, pa.array(n), lists], ["doc_id", "node", "n", "first"]
                )

    return docs.mapInArrow(run, "doc_id long, node long, n long, first array<bigint>")


def t_occurrences(lists: list[np.ndarray], required: int, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that stand in ``required`` or more of the ascending ``lists``, and in how many.

    DivideSkip: the longest lists are set aside. What the merge of the others
    leaves able to reach ``required`` is looked up in them by binary search.
    """
    lists = sorted(lists, key=len)
    longest = max((len(x) for x in lists), default=1)
    aside = min(int(required / (PROBE_COST * np.log2(longest + 1) + 1)), required - 1, len(lists))
    short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
    count = np.bincount(np.concatenate(short), minlength=documents) if short else np.zeros(documents, np.int64)
    left = np.flatnonzero(count >= required - aside)
    count = count[left]
    for i, postings in enumerate(long):
        if not len(left):
            break
        at = np.minimum(np.searchsorted(postings, left), len(postings) - 1)
        count = count + (postings[at] == left)
        if i % 16 == 15:
            able = count >= required - (len(long) - i - 1)
            left, count = left[able], count[able]
    enough = count >= required
    return left[enough], count[enough]


def connect(sets: list[np.ndarray]) -> np.ndarray:
    """For each of the sets, the first set that it is connected with by links within the group."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    root = np.arange(m)
    tokens, who = np.concatenate(sets), np.repeat(np.arange(m), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, who = tokens[order], who[order]
    for i in range(m - 1):
        if not root.any():
            break  # all are connected with the first
        begin, end = np.searchsorted(tokens, sets[i], "left"), np.searchsorted(tokens, sets[i], "right")
        lists = [who[a:b] for a, b in zip(begin, end, strict=True) if b - a > 1]
        # A linked set has four fifths of this one's size at least.
        required = -(-4 * (sizes[i] + -(-4 * sizes[i] // 5)) // 9)
        if len(lists) < required:
            continue
        found, overlap = t_occurrences(lists, int(required), m)
        linked = found[180 * overlap >= 80 * (sizes[i] + sizes[found])]
        joined = np.unique(np.append(root[linked], root[i]))
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def _links_in_groups(members: DataFrame) -> DataFrame:
    """Links that connect the nodes of each ``key`` as far as their sets do, from rows sorted by it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, sets = None, [], []

        def links() -> pa.RecordBatch:
            root = connect(sets)
            moved = np.flatnonzero(root != np.arange(len(root)))
            own = np.array(nodes, dtype=np.int64)
            return pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[root[moved]])], ["a", "b"])

        for batch in batches:
            for step in steps(batch, "text"):
                tokens, owner = shingle_sets(step.column("text"))
                found = nodes_of(tokens, owner, step.num_rows)
                edges = np.searchsorted(owner, np.arange(step.num_rows + 1))
                wanted = zip(step.column("key").to_pylist(), step.column("node").to_pylist(), strict=True)
                for i, (own, node) in enumerate(wanted):
                    if own != key:
                        if len(sets) > 1:
                            yield links()
                        key, nodes, sets = own, [], []
                    if node == found[i]:  # else another text with the same doc_id
                        nodes.append(node)
                        sets.append(tokens[edges[i] : edges[i + 1]].copy())
        if len(sets) > 1:
            yield links()

    return members.mapInArrow(run, "a long, b long")


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """``node`` and ``hub``: every two nodes that can link have a hub in common."""
    spark = nodes.sparkSession
    tokens = nodes.select("node", "n", F.explode("first").alias("token")).repartition("token")
    lists = tokens.groupBy("token").agg(F.count("*").alias("members"), F.min("node").alias("hub")).where("members > 1")
    path = work_path(spark, "inverted-lists")
    tokens.join(lists, "token").write.parquet(path)
    shared = spark.read.parquet(path)
    # Short lists: pairs are counted, and most meet too seldom for a link.
    short = shared.where(F.col("members") <= PAIRED_LIST)
    other = short.select("token", F.col("node").alias("other"), F.col("n").alias("m"))
    near = (F.col("node") < F.col("other")) & (5 * F.least("n", "m") >= 4 * F.greatest("n", "m"))
    pairs = short.select("token", "node", "n").join(other, "token").where(near)
    pairs = pairs.groupBy("node", "other", "n", "m").agg(F.count("*").alias("met"))
    # The larger set's shingles after its first ones can't make up for more than this.
    overlap = F.ceil(4 * (F.col("n") + F.col("m")) / 9)
    possible = pairs.where(F.col("met") >= overlap - F.ceil(4 * F.greatest("n", "m") / 5) + 1)
    long = shared.where(F.col("members") > PAIRED_LIST)
    # Pairs that meet in a long list too are together there, so leaving them out above loses none.
    return (
        possible.select(F.col("node").alias("hub"), F.explode(F.array("node", "other")).alias("node"))
        .unionByName(long.select("hub", "node"))
        .distinct()
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's number of shingles and its component of linked documents.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to, one row for each row of ``docs``. Only A-Z lose their case. A null,
    empty or blank text has no shingle and links with nothing. Rows without a
    doc_id are left out; other columns are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    path = work_path(spark, "first-shingles")
    first_shingles(docs, frequent_shingles(docs)).write.parquet(path)
    sets = spark.read.parquet(path)
    nodes = sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("first").alias("first"))
    path = work_path(spark, "candidate-groups")
    _candidate_groups(nodes).write.parquet(path)
    groups = spark.read.parquet(path)

    parts = groups.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, part), F.greatest(p, part)))
    placed = groups.join(parts, "hub").select("node", "hub", F.explode(meets).alias("meets"))
    placed = placed.join(nodes.select("node", "doc_id"), "node")
    placed = placed.select("doc_id", "node", F.xxhash64("hub", "meets").alias("key"))
    members = placed.groupBy("doc_id").agg(F.collect_set(F.struct("node", "key")).alias("places")).join(docs, "doc_id")
    members = members.select(F.explode("places").alias("place"), "text").select("place.node", "place.key", "text")
    path = work_path(spark, "links")
    _links_in_groups(members.repartition("key").sortWithinPartitions("key", "node")).write.parquet(path)

    labels = components(spark.read.parquet(path)).withColumnRenamed("component", "root")
    own = sets.select("doc_id", "node", "n").join(labels, "node", "left")
    own = own.withColumn("root", F.coalesce("root", "node"))
    smallest = own.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return own.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")
    )
