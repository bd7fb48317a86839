"""Hard negatives: rows of another label that an anchor scores almost as high as its own ones.

Anchors are searched in blocks. A block's anchors are joined to a spanning tree
of the shortest edges. By the Cauchy-Schwarz inequality, the score of a row can
differ between the two ends of an edge by the edge's length times the row's norm
at most. So, walking down the tree, the parent's score or its bounds give bounds
at the child, and only rows whose bounds overlap the child's window of wanted scores are
scored again.

Scores are inner products in fixed point: a component ``x`` counts as
``floor(scale * x)``, which makes them exact integers, alike on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.session import work_path

SCALE = 256
# Anchors in a block, and rows that a task scores at once.
BLOCK_ANCHORS = 1500
TILE_ROWS = 4096
LARGEST = 2**63 - 1

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and the fixed-point ``vector`` of rows that can be scored, one for each vec_id.

    A row with a null vec_id or label, a null vector, or a null or infinite
    component or one that is no number is left out. Of rows with the same vec_id, the one
    with the least label and then vector stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fixed = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), fixed.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


class Tile:
    """Some rows in arrays; a shorter vector is filled up with zeros."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, dimensions: int = 0):
        self.ids = rows.column("vec_id").to_numpy()
        self.labels = rows.column("label").to_numpy()
        vectors = rows.column("vector")
        vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
        sizes = np.diff(vectors.offsets.to_numpy())
        self.vectors = np.zeros((len(sizes), max(dimensions, int(sizes.max(initial=0)))))
        self.vectors[np.arange(self.vectors.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
        self.norms = np.sqrt(np.square(self.vectors).sum(axis=1))

    def as_type(self, kind: type) -> np.ndarray:
        return self.vectors.astype(np.int64).astype(object) if kind is object else self.vectors.astype(kind)


def exact_type(largest: float) -> type:
    """The fastest type in which sums of integers are exact that stay below ``largest``."""
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else object


class AnchorTree:
    """A block's anchors and their shortest spanning tree, from which scores are bounded."""

    def __init__(self, anchors: Tile):
        self.anchors = anchors
        n, vectors = len(anchors.ids), anchors.vectors
        self.parent, self.edge = np.full(n, -1), np.zeros(n)
        nearest, distance, outside = np.zeros(n, dtype=np.int64), np.full(n, np.inf), np.ones(n, dtype=bool)
        children: list[list[int]] = [[] for _ in range(n)]
        node = 0
        for step in range(n):
            outside[node] = False
            if step:
                self.parent[node], self.edge[node] = nearest[node], distance[node]
                children[nearest[node]].append(node)
            own = np.sqrt(np.square(vectors - vectors[node]).sum(axis=1))
            closer = own < distance
            nearest[closer], distance[closer] = node, own[closer]
            node = int(np.argmin(np.where(outside, distance, np.inf)))
        self.order: list[tuple[int, int]] = []  # each anchor after its parent, with its depth
        stack = [(0, 0)] if n else []
        while stack:
            node, depth = stack.pop()
            self.order.append((node, depth))
            stack += [(child, depth + 1) for child in children[node]]

    def walk(self, tile: Tile, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each anchor with the places of the rows scored for it, and their scores.

        ``wanted`` tells from an anchor and the rows' lower and upper bounds which rows to score.
        """
        kind = exact_type(self.anchors.norms.max(initial=0) * tile.norms.max(initial=0))
        rows, anchors = tile.as_type(kind), self.anchors.as_type(kind)
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for node, depth in self.order:
            if depth:
                low, high = bounds[depth - 1]
                # A little more than the inequality asks for, so that rounding can't break it.
                slack = self.edge[node] * tile.norms * (1 + 1e-9) + 1e-9 * (np.abs(low) + np.abs(high)) + 1e-6
                low, high = low - slack, high + slack
                at = np.flatnonzero(wanted(node, low, high))
            else:
                low, high = np.empty(len(rows)), np.empty(len(rows))
                at = np.arange(len(rows))
            scores = (rows @ anchors[node])[at] if 2 * len(at) > len(rows) else rows[at] @ anchors[node]
            if kind is object:
                scores = np.array([max(-LARGEST, min(LARGEST, int(x))) for x in scores], dtype=np.int64)
                low[at], high[at] = -np.inf, np.inf
            else:
                low[at] = high[at] = scores
            bounds[depth] = low, high
            yield node, at, scores.astype(np.int64)


def _highest(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores with their ids, equal ones by the smaller id."""
    if len(scores) > n:
        last = np.partition(scores, len(scores) - n)[len(scores) - n]
        scores, ids = scores[scores >= last], ids[scores >= last]
    order = np.lexsort((ids, -scores))[:n]
    return scores[order], ids[order]


def _tiles(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[Tile]:
    for batch in batches:
        for begin in range(0, batch.num_rows, TILE_ROWS):
            yield Tile(batch.slice(begin, TILE_ROWS), dimensions)


class Windows:
    """For some windows of an anchor's scores, the highest ones found so far in each."""

    def __init__(self, low: np.ndarray, high: np.ndarray, n: int):
        self.low, self.high, self.n = low.copy(), high, n
        none = np.zeros(0, dtype=np.int64)
        self.found = [(none, none)] * len(low)
        self._set_hull()

    def _set_hull(self) -> None:
        self.least = self.low.min(initial=LARGEST)
        self.most = self.high.max(initial=-LARGEST)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        near = (scores >= self.least) & (scores <= self.most)
        scores, ids = scores[near], ids[near]
        if not len(scores):
            return
        for i, (low, high) in enumerate(zip(self.low, self.high, strict=True)):
            fits = (scores >= low) & (scores <= high)
            if fits.any():
                known, names = self.found[i]
                self.found[i] = _highest(np.append(known, scores[fits]), np.append(names, ids[fits]), self.n)
                if len(self.found[i][0]) == self.n:
                    self.low[i] = self.found[i][0][-1]  # lower ones no longer matter
        self._set_hull()


def _search(
    rows: DataFrame, tree: AnchorTree, low: list[np.ndarray], high: list[np.ndarray], n: int, same_label: bool
) -> DataFrame:
    """The ``n`` highest scores in each window of each anchor, over rows of its label or of all others.

    Returns anchor (its number), window, vec_id, score and rank.
    """
    dimensions = tree.anchors.vectors.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = [Windows(a, b, n) for a, b in zip(low, high, strict=True)]
        anchors = tree.anchors
        for tile in _tiles(batches, dimensions):

            def wanted(node: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
                own = (tile.labels == anchors.labels[node]) == same_label
                return own & (most >= windows[node].least) & (least <= windows[node].most)

            for node, at, scores in tree.walk(tile, wanted):
                real = ((tile.labels[at] == anchors.labels[node]) == same_label) & (tile.ids[at] != anchors.ids[node])
                windows[node].add(scores[real], tile.ids[at[real]])
        found = [(a, w, ids, s) for a, own in enumerate(windows) for w, (s, ids) in enumerate(own.found) if len(s)]
        sizes = [len(s) for *_, s in found]
        columns = [np.repeat([f[0] for f in found], sizes), np.repeat([f[1] for f in found], sizes)]
        columns += [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (2, 3)]
        names = ["anchor", "window", "vec_id", "score"]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(run, "anchor long, window long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """For each anchor and positive, the best rows of another label that score well but clearly lower.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` picks the anchors by vec_id or
    label. An anchor's positives are the ``positives`` other rows of its label that it
    scores highest. A negative has ``least_percent`` to ``most_percent`` of the positive's
    score, and the ``negatives`` highest of them are returned: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score. Equal
    scores are in the order of vec_id. ``usable_vectors`` tells which rows take
    part. Vectors of different lengths are compared as if zeros followed the shorter one.
    """
    spark = rows.sparkSession
    path, found_path = work_path(spark, "vectors"), work_path(spark, "hard-negatives")
    usable_vectors(rows).write.parquet(path)
    rows = spark.read.parquet(path)
    spark.createDataFrame([], RESULT).write.parquet(found_path)
    anchors = rows.where(is_anchor)
    blocks = anchors.count() // BLOCK_ANCHORS + 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    for number in range(blocks):
        own = Tile(anchors.where(block == number).orderBy("vec_id").toArrow())
        if not len(own.ids):
            continue
        tree = AnchorTree(own)
        everything = [np.array([x]) for x in (-LARGEST, LARGEST)]
        near = _search(rows, tree, [everything[0]] * len(own.ids), [everything[1]] * len(own.ids), positives, True)
        near = near.orderBy("anchor", "rank").toArrow()
        anchor, positive, score = (near.column(c).to_numpy() for c in ("anchor", "vec_id", "score"))
        edges = np.searchsorted(anchor, np.arange(len(own.ids) + 1))
        # With a negative score, a smaller share of it would be a higher score: such a window is empty.
        bounds = [(-(-int(s) * least_percent // 100), int(s) * most_percent // 100) for s in score]
        low, high = np.array(bounds, dtype=np.int64).reshape(-1, 2).T
        split = lambda values: [values[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        found = _search(rows, tree, split(low), split(high), negatives, False)
        pairs = pa.table({
            "anchor": anchor, "window": np.arange(len(anchor)) - edges[anchor], "anchor_id": own.ids[anchor],
            "positive_id": positive, "positive_score": score,
        })
        named = found.join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "window"])
        named = named.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(found_path)
    return spark.read.parquet(found_path)
