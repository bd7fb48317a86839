"""Benchmark items inside documents, also when their numbers, names or units were exchanged.

Texts are reduced to templates: a number, a unit after a number, and a name
(capitalised words inside a sentence, but not in capitals) become placeholders of their type, and
other words lose their case. Windows of a document's template are hash-joined
with those of the items. Along one alignment, each of an item's values must
always meet the same value in the document: a question with new parameters is
consistent in that way, a chance likeness is not. Words that were put in or left
out move the rest of an item, so neighbouring alignments that agree count together.

Each text has three templates. The plain one has no placeholders and no case, so that a
copy in capitals or in lower case is found. In the strict one, a sentence's first word is no
name, and windows of few words of their own keep their numbers and names. In the
loose one every capitalised word may be a name, since the text around a copy
decides where its sentence begins, and all values are placeholders; where few words
are left, the signs of arithmetic between them must be the same, and more of the
item must be held.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.text_arrays import bound_batches, column_bytes, lower_ascii, mix, prefix_hash, span_hash, spans, steps

WINDOW = 8
# A shorter item can't be told from an everyday phrase and isn't looked for.
LEAST_ITEM = 5
# A window with fewer words of its own than this keeps the words behind its placeholders.
LEAST_WORDS = 4
# Share of an item's windows that a document must hold.
LEAST_SHARE = 0.5
# The same for windows that are mostly placeholders: a chance likeness is likelier there.
LEAST_SHARE_OF_VALUES = 0.8
# Bits of the filter that spares most windows the join; fixed, however long the benchmark is.
FILTER_BITS = 1 << 23

LOOSE = 1  # the number of this template
NUMBER, NAME, UNIT = (np.uint64(n) for n in (11, 12, 13))
SIGNS = np.isin(np.arange(256), np.frombuffer(b"+-*/^=<>", np.uint8))
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years mph kmh hz khz mhz ghz w kw mw v a j kj cal kcal pa kpa bar k c f "
    "dollar dollars euro euros pound pounds cent cents rupee rupees percent degrees degree meter meters metre metres "
    "kilometer kilometers mile miles inch inches foot feet gram grams kilogram kilograms liter liters litre litres"
).split()


def _words(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For the strict, the loose and the plain template: each word's hash, placeholder type (0: none) and text number.

    Adjacent words of a name are one word. The fourth array has a hash of the
    signs between a word and the next one, or 0, the last two have hashes of a
    name's first and last word.
    """
    digit = (data >= 48) & (data <= 57)
    mark = (data == 44) | (data == 46)
    mark[1:] &= digit[:-1]
    mark[:-1] &= digit[1:]
    upper = (data >= 65) & (data <= 90)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    lower = lower_ascii(data)
    accented = np.zeros(len(data), dtype=bool)  # À to Þ, the second byte of which is 32 below that of à to þ
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    lower[accented] += 32
    upper[:-1] |= accented[1:]
    (n_first, n_last, n_owner), (w_first, w_last, w_owner) = spans(digit | mark, offsets), spans(letter, offsets)
    order = np.argsort(np.concatenate([n_first, w_first]), kind="stable")
    first, last, owner = (
        np.concatenate(x)[order] for x in ((n_first, w_first), (n_last, w_last), (n_owner, w_owner))
    )
    prefix = prefix_hash(lower)
    hashes = span_hash(prefix, first, last)
    number = np.concatenate([np.ones(len(n_first), bool), np.zeros(len(w_first), bool)])[order]
    after_number = np.append(False, number[:-1] & (owner[1:] == owner[:-1]) & (first[1:] - last[:-1] <= 1))[: len(first)]
    units, at = column_bytes(pa.array(UNITS))
    unit = after_number & np.isin(hashes, span_hash(prefix_hash(units), at[:-1], at[1:]))
    # A sentence begins after . ! ? : or a line end, and with the text.
    stops = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(b".!?:\n", np.uint8)))])
    before = np.append(0, last[:-1])[: len(first)]
    inner = np.append(False, owner[1:] == owner[:-1])[: len(first)] & (stops[first] == stops[np.minimum(before, first)])
    capitals = (last - first > 1) & upper[np.minimum(first + 1, len(data) - 1)] if len(first) else inner
    name = ~number & upper[first] & ~capitals if len(first) else inner
    sign = SIGNS[data]
    signs, sign_prefix = np.concatenate([[0], np.cumsum(sign)]), prefix_hash(data[sign])
    found = []
    for named in (name & inner, name):
        kind = np.select([number, unit, named], [NUMBER, UNIT, NAME], np.uint64(0))
        named = kind == NAME
        goes_on = np.append(False, named[1:] & named[:-1] & inner[1:] & (first[1:] - last[:-1] == 1))[: len(first)]
        begin = np.flatnonzero(~goes_on)
        end = np.append(begin[1:], len(first))[: len(begin)] - 1
        after = np.append(first[begin[1:]], len(data))[: len(begin)]
        between = span_hash(sign_prefix, signs[last[end]], signs[after])
        merged = span_hash(prefix, first[begin], last[end])
        found.append((merged, kind[begin], owner[begin], between, hashes[begin], hashes[end]))
    nothing = np.zeros(len(hashes), dtype=np.uint64)
    return [*found, (hashes, nothing, owner, nothing, hashes, hashes)]


def _chain(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """A hash of ``size`` words from each first one on."""
    total = np.full(len(first), size, dtype=np.uint64)
    for k in range(size):
        total = mix(total + words[first + k])
    return total


def _windows(words: tuple[np.ndarray, ...], size: int, template: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of each template window, and how many words or signs it has besides placeholders."""
    hashes, kind, owner, signs = words[:4]
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    plain = np.concatenate([[0], np.cumsum(kind == 0)])
    signed = np.concatenate([[0], np.cumsum(signs > 0)])
    whole = np.flatnonzero(owner[:n] == owner[size - 1 :])
    own = plain[whole + size] - plain[whole]
    if template == LOOSE:
        # Nothing but placeholders is like any other list of values.
        telling = own + signed[whole + size - 1] - signed[whole] > 0
        whole, own = whole[telling], own[telling]
    total = _chain(np.where(kind > 0, kind, hashes), whole, size)
    few = np.flatnonzero(own < LEAST_WORDS)
    if template == LOOSE:
        total[few] += _chain(signs, whole[few], size - 1)
        own[few] += signed[whole[few] + size - 1] - signed[whole[few]]
    else:
        total[few] = _chain(hashes, whole[few], size)
        own[few] = size
    return mix(total + np.uint64(template)), whole, own


def template_windows(texts: DataFrame, key: str, size: int, wanted: bytes | None = None) -> DataFrame:
    """The template windows of ``size`` words of every text, or those that the filter ``wanted`` may hold.

    Returns ``key``, template (its number), window (its hash), at (its first
    word), own (how many words or signs it has besides placeholders) and values:
    for each of its words the hash of what stands behind the placeholder, or 0, and
    then the last part of its first word and the first part of its last one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.unpackbits(np.frombuffer(wanted, np.uint8))
        for batch in batches:
            for step in steps(batch, "text"):
                for template, words in enumerate(_words(*column_bytes(step.column("text")))):
                    window, at, own = _windows(words, size, template)
                    if bits is not None:
                        hit = np.flatnonzero(bits[window % np.uint64(FILTER_BITS)])
                        window, at, own = window[hit], at[hit], own[hit]
                    hashes, kind, owner, _signs, head, tail = words
                    word = at[:, None] + np.arange(size)
                    values = np.where(kind[word] > 0, hashes[word], np.uint64(0))
                    values = np.column_stack([values, tail[at], head[at + size - 1]]).view(np.int64).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [
                            step.column(key).take(pa.array(owner[at])),
                            pa.array(np.full(len(at), template, dtype=np.int32)),
                            pa.array(window.view(np.int64)),
                            pa.array(at - np.searchsorted(owner, owner[at])),
                            pa.array(own.astype(np.int32)),
                            pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * (size + 2), values),
                        ],
                        [key, "template", "window", "at", "own", "values"],
                    )

    schema = f"{key} {texts.schema[key].dataType.simpleString()}, template int, window long, at long, own int, values array<bigint>"
    return texts.select(key, "text").mapInArrow(run, schema)


def _filter(windows: DataFrame) -> bytes:
    """A bit for each window hash modulo the filter's size, gathered from at most that many numbers."""
    place = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1))
    places = windows.select(place.alias("place")).distinct().toArrow().column("place").to_numpy()
    bits = np.zeros(FILTER_BITS, dtype=np.uint8)
    bits[places] = 1
    return np.packbits(bits).tobytes()


def _best_alignment(hits: list[dict], final: int) -> tuple[int, int]:
    """How many of an item's windows a document holds in one place, and how many of its values differ there.

    Each hit has at and item_at (the window's place in both texts), own, values and
    item_values. Beginning with the fullest alignment, those next to it join in
    as long as each of the item's values keeps meeting the same one. One window at
    least must have enough words in common, be they its own or equal values. Names
    around a copy can run on into its first word and into the last one of its ``final`` window.
    """
    alignments: dict[int, tuple[set[int], dict[int, int]]] = {}
    broken, telling = set(), set()
    for hit in hits:
        shift = hit["at"] - hit["item_at"]
        held, met = alignments.setdefault(shift, (set(), {}))
        held.add(hit["item_at"])
        (*owns, own_tail, own_head), (*others, tail, head) = hit["item_values"], hit["values"]
        if hit["item_at"] == 0 and own_tail == tail:
            others[0] = owns[0]
        if hit["item_at"] == final and own_head == head:
            others[-1] = owns[-1]
        alike = sum(own == other != 0 for own, other in zip(owns, others, strict=True))
        if hit["own"] + alike >= LEAST_WORDS:
            telling.add(shift)
        for own, other in zip(owns, others, strict=True):
            if own and other and met.setdefault(own, other) != other:
                broken.add(shift)
    shifts = sorted(alignments.keys() - broken)
    best, used = (0, 0), set()
    for start in sorted(range(len(shifts)), key=lambda i: -len(alignments[shifts[i]][0])):
        if start in used:
            continue
        held, met, told = set(), {}, False
        for way in (range(start, len(shifts)), range(start - 1, -1, -1)):
            near = shifts[start]
            for i in way:
                if abs(shifts[i] - near) > WINDOW:
                    break
                more, pairs = alignments[shifts[i]]
                if i not in used and all(met.get(own, other) == other for own, other in pairs.items()):
                    used.add(i)
                    held |= more
                    met |= pairs
                    told |= shifts[i] in telling
                    near = shifts[i]
        if told:
            best = max(best, (len(held), -sum(own != other for own, other in met.items())))
    return best[0], -best[1]


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns doc_id, item_id, share (of the item's windows) and changed (how many
    of the item's values differ in the document), one row per pair. Null and
    empty texts match nothing. Repeated documents or items with the same id
    count once. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    items = benchmark.select("item_id", "text").where("text is not null and item_id is not null")
    found = None
    covered = None
    for size in range(LEAST_ITEM, WINDOW + 1):
        # Only items shorter than a window are matched as one window of their own length.
        own = template_windows(items, "item_id", size).withColumnsRenamed({"at": "item_at", "values": "item_values"})
        if size < WINDOW:
            longer = template_windows(items, "item_id", size + 1).select("item_id", "template")
            own = own.join(longer, ["item_id", "template"], "left_anti")
        own = own.distinct()
        if size < WINDOW and own.isEmpty():
            continue
        hits = template_windows(docs, "doc_id", size, _filter(own)).drop("own").join(own, ["window", "template"])
        least = F.when(F.col("own") < LEAST_WORDS, max(least_share, LEAST_SHARE_OF_VALUES)).otherwise(least_share)
        windows = own.select("item_id", "template", "item_at", least.alias("least")).distinct()
        totals = windows.groupBy("item_id", "template").agg(
            F.count_distinct("item_at").alias("windows"), F.avg("least").alias("least"), F.max("item_at").alias("final")
        )
        totals = totals.withColumn("least", F.round("least", 9) - 1e-9)  # a sum of shares may end just above them
        found = hits if found is None else found.unionByName(hits)
        covered = totals if covered is None else covered.unionByName(totals)
    hit = F.struct("at", "item_at", "own", "values", "item_values")
    pairs = found.groupBy("doc_id", "item_id", "template").agg(F.collect_set(hit).alias("hits")).join(covered, ["item_id", "template"])
    held = F.size(F.array_distinct(F.transform("hits", lambda h: h["item_at"])))
    pairs = pairs.where(held / F.col("windows") >= F.col("least")).select("doc_id", "item_id", "windows", "least", "final", "hits")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("hits"), batch.column("final"), strict=True)
            best = [_best_alignment(hits.as_py(), final.as_py()) for hits, final in rows]
            columns = [pa.array([b[0] for b in best], pa.int64()), pa.array([b[1] for b in best], pa.int32())]
            columns = [*map(batch.column, ("doc_id", "item_id", "windows", "least")), *columns]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "windows", "least", "held", "changed"])

    item_type = items.schema["item_id"].dataType.simpleString()
    best = pairs.mapInArrow(align, f"doc_id long, item_id {item_type}, windows long, least double, held long, changed int")
    best = best.withColumn("share", F.col("held") / F.col("windows")).where("held > 0 and share >= least").groupBy("doc_id", "item_id")
    return best.agg(F.max("share").alias("share"), F.min_by("changed", F.struct(-F.col("share"), "changed")).alias("changed"))
