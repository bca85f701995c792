"""Mine hard negatives: vectors of another label that score a set share of an anchor's positives.

Vectors are indexed by a tree of split points.  A node sends each vector to the nearest of
its split points, and every split point stores the range of its distances to the vectors of
each sibling.  A search asks for scores in a window, which is an annulus around the anchor.
By the triangle inequality the stored ranges rule out siblings that can't reach into it.
What is left is scored exactly, so the tree changes the time taken, never the result.

The split points come from a sample of at most ``SAMPLE_ROWS`` vectors.  All vectors are then
dealt to the leaves, and leaves are cut into blocks of bounded size.  A search visits blocks
with batches of anchors, so neither a crowded leaf nor a common vector gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigscope.llm.batches import written
from trigscope.llm.passages import batch_of, rows_of, spans

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
LOW_PERCENT, HIGH_PERCENT = 30, 90
ANCHOR_EVERY = 100

SAMPLE_ROWS = 8192
FANOUT = 8
LEAF_SAMPLE = 256
BLOCK_ROWS = 4096
BATCH_ROWS = 256
LOWEST, HIGHEST = -(1 << 62), 1 << 62

BLOCKS = "leaf int, part int, ids binary, labels binary, vectors binary"
ROUTES = pa.schema([("leaf", pa.int32()), ("part", pa.int32()), *((f, pa.binary()) for f in ("anchors", "targets", "anchor_labels", "lows", "highs", "anchor_vectors"))])
FOUND = pa.schema([(f, pa.int64()) for f in ("anchor_id", "target", "score", "vec_id")])


@dataclass
class Vectors:
    """How vectors are stored: whole numbers of one kind, ``size`` of them in each."""

    size: int
    kind: type

    def matrix(self, packed: bytes) -> np.ndarray:
        return np.frombuffer(packed, self.kind).reshape(-1, self.size)

    def products(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Exact inner products of all rows of a with all rows of b, in the fastest type that holds them."""
        bound = self.size * float(np.abs(a.astype(np.float64)).max(initial=0)) * float(np.abs(b.astype(np.float64)).max(initial=0))
        kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
        return a.astype(kind) @ b.astype(kind).T


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors.astype(np.float64)).sum(axis=1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = norms(a)[:, None] + norms(b)[None, :] - 2 * (a.astype(np.float64) @ b.astype(np.float64).T)
    return np.sqrt(np.maximum(squared, 0))


@dataclass
class SplitTree:
    """Nodes with their split points; a child is another node's number, or ``~leaf``."""

    points: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    paths: list[list[tuple[int, int]]] = field(default_factory=list)  # of each leaf: the nodes above it and the turns taken
    # For each node: least and greatest distance from split point i to the vectors below child j, and their squared lengths.
    near: list[np.ndarray] = field(default_factory=list)
    far: list[np.ndarray] = field(default_factory=list)
    lengths: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, sample: np.ndarray) -> SplitTree:
        tree = cls()
        tree.grow(sample, [])
        return tree

    def grow(self, sample: np.ndarray, path: list[tuple[int, int]]) -> int:
        """Split a sample at points far from each other until few vectors, or only copies, are left."""
        chosen = [0]
        if len(sample) > LEAF_SAMPLE:
            nearest = distances(sample, sample[:1])[:, 0]
            while len(chosen) < FANOUT and nearest.max() > 0:
                chosen.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
        if len(chosen) == 1:
            self.paths.append(path)
            return ~(len(self.paths) - 1)
        node, points = len(self.points), sample[chosen]
        self.points.append(points)
        self.children.append([])
        self.near.append(np.full((len(points), len(points)), np.inf))
        self.far.append(np.full((len(points), len(points)), -np.inf))
        self.lengths.append(np.tile([[np.inf], [-np.inf]], len(points)))
        turn = distances(sample, points).argmin(axis=1)
        for child in range(len(points)):
            self.children[node].append(self.grow(sample[turn == child], [*path, (node, child)]))
        return node

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        out = np.zeros(len(vectors), np.int32)
        open_ = [(0, np.arange(len(vectors)))] if self.points else []
        while open_:
            node, rows = open_.pop()
            turn = distances(vectors[rows], self.points[node]).argmin(axis=1)
            for number, child in enumerate(self.children[node]):
                own = rows[turn == number]
                if child < 0:
                    out[own] = ~child
                elif len(own):
                    open_.append((child, own))
        return out

    def ranges(self, leaf: int, vectors: np.ndarray) -> Iterator[tuple[int, int, int, float, float]]:
        """Node, split point (-1: squared length), child, least and greatest distance for one leaf's vectors."""
        for node, child in self.paths[leaf]:
            away = distances(self.points[node], vectors)
            yield from ((node, point, child, float(d.min()), float(d.max())) for point, d in enumerate(away))
            yield node, -1, child, float(norms(vectors).min()), float(norms(vectors).max())

    def widen(self, node: int, point: int, child: int, near: float, far: float) -> None:
        """Make a stored range hold ``near`` and ``far`` as well."""
        least, most = self.lengths[node] if point < 0 else (self.near[node][point], self.far[node][point])
        least[child], most[child] = min(least[child], near), max(most[child], far)

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold vectors scoring in [low, high], each with the rows of ``anchors`` that need it."""
        own = norms(anchors)
        open_ = [(0 if self.points else ~0, np.arange(len(anchors)))]
        while open_:
            node, rows = open_.pop()
            if not len(rows):
                continue
            if node < 0:
                yield ~node, rows
                continue
            away = distances(anchors[rows], self.points[node])[:, :, None]
            least = np.maximum(self.near[node] - away, away - self.far[node]).max(axis=1)
            most = (away + self.far[node]).min(axis=1)
            # A score s belongs to the squared distance |a|^2 + |x|^2 - 2s.
            outer = own[rows, None] + self.lengths[node][1] - 2.0 * low[rows, None]
            inner = own[rows, None] + self.lengths[node][0] - 2.0 * high[rows, None]
            slack = 1e-9 * (1 + np.abs(away).max(axis=1))
            meets = (outer >= 0) & (least - slack <= np.sqrt(np.maximum(outer, 0))) & (most + slack >= np.sqrt(np.maximum(inner, 0)))
            open_.extend((child, rows[meets[:, number]]) for number, child in enumerate(self.children[node]))


def whole_numbers(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Components as floor(256 x), short vectors filled up with zeros, and which vectors have only finite components."""
    length = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(pc.list_flatten(vectors).cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    row, place = np.repeat(np.arange(len(vectors)), length), spans(np.zeros_like(length), length)
    finite = np.isfinite(values)
    out = np.zeros((len(vectors), size))
    out[row, place] = np.floor(SCALE * np.where(finite, values, 0))
    return out, np.bincount(row[~finite], minlength=len(vectors)) == 0


def stored_vectors(embeddings: DataFrame) -> tuple[DataFrame, Vectors]:
    """``vec_id``, ``label`` and the vector in whole numbers of every row that takes part, one row for each vec_id."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding").where("vec_id is not null and label is not null and embedding is not null")
    finite = F.filter("embedding", lambda x: F.abs(x) < float("inf"))
    size, largest = rows.agg(F.max(F.size("embedding")), F.max(F.greatest(F.array_max(finite), -F.array_min(finite)))).first()
    largest = SCALE * (largest or 0) + 1
    form = Vectors(max(1, size or 1), np.int16 if largest < 1 << 15 else np.int32 if largest < 1 << 31 else np.int64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, finite = whole_numbers(batch.column("embedding"), form.size)
            width = form.size * np.dtype(form.kind).itemsize
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(values.astype(form.kind).tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), packed], names=["vec_id", "label", "vector"]).filter(pa.array(finite))

    packed = rows.mapInArrow(pack, "vec_id long, label long, vector binary")
    one = packed.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return written(one.select("vec_id", "row.*"), "vectors"), form


def joined(column: pa.ChunkedArray | pa.Array) -> bytes:
    return b"".join(column.to_pylist())


@dataclass
class Sample:
    """Some of the vectors, which tell how high the best scores are at least."""

    form: Vectors
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def raised(self, low: np.ndarray, high: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, same_label: bool, count: int) -> np.ndarray:
        """``low``, or the score that ``count`` sampled matches reach: nothing below it can be among the first."""
        if len(self.ids) < count:
            return low
        scores = self.form.products(anchors, self.vectors)
        fits = ((labels[:, None] == self.labels) == same_label) & (ids[:, None] != self.ids) & (scores >= low[:, None]) & (scores <= high[:, None])
        best = np.partition(np.where(fits, scores, LOWEST), -count, axis=1)[:, -count]
        return np.maximum(low, best.astype(np.int64))


class VectorIndex:
    """All vectors in blocks under the leaves of a split tree."""

    def __init__(self, vectors: DataFrame, form: Vectors):
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
        ids, labels = (np.array([r[c] for r in sample], np.int64) for c in ("vec_id", "label"))
        self.form, self.sample = form, Sample(form, ids, labels, form.matrix(b"".join(r["vector"] for r in sample)))
        self.tree = tree = SplitTree.fit(self.sample.vectors)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = pa.array(tree.leaves(form.matrix(joined(batch.column("vector")))), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, leaf], names=[*batch.schema.names, "leaf"])

        def pack(group: pa.Table) -> pa.Table:
            group = group.sort_by("vec_id")
            ids, labels = (pa.array([group[c].to_numpy().tobytes()], pa.binary()) for c in ("vec_id", "label"))
            return pa.table({"leaf": group["leaf"][:1], "part": group["part"][:1], "ids": ids, "labels": labels, "vectors": pa.array([joined(group["vector"])], pa.binary())})

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["node", "point", "child", "near", "far"]
            for leaf, packed in rows_of(batches, "leaf", "vectors"):
                rows = list(tree.ranges(leaf, form.matrix(packed)))
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema([*((n, pa.int32()) for n in names[:3]), *((n, pa.float64()) for n in names[3:])]))

        placed = vectors.mapInArrow(place, "vec_id long, label long, vector binary, leaf int")
        # One number for each leaf, of which the sample allows a few hundred at most.
        self.parts = {leaf: 1 + n // BLOCK_ROWS for leaf, n in placed.groupBy("leaf").count().collect()}
        parts = F.element_at(F.create_map(*(F.lit(x) for pair in self.parts.items() for x in pair)), F.col("leaf")) if self.parts else F.lit(1)
        placed = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
        self.blocks = written(placed.groupBy("leaf", "part").applyInArrow(pack, BLOCKS), "vector-blocks")
        ranges = self.blocks.select("leaf", "vectors").mapInArrow(measure, "node int, point int, child int, near double, far double")
        for row in ranges.groupBy("node", "point", "child").agg(F.min("near"), F.max("far")).collect():
            tree.widen(*row)

    def best(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """The ``count`` highest scores between ``low`` and ``high`` for every row of ``anchors``.

        ``anchors`` has vec_id, label, vector, target, low and high; the result anchor_id, target,
        score, vec_id and rank.  ``same_label`` tells whether a match has the anchor's label or another.
        """
        form, sample, tree, parts = self.form, self.sample, self.tree, self.parts

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BATCH_ROWS):
                    piece = batch.slice(at, BATCH_ROWS)
                    ids, labels, targets, low, high = (piece.column(c).to_numpy() for c in ("vec_id", "label", "target", "low", "high"))
                    vectors = form.matrix(joined(piece.column("vector")))
                    low = sample.raised(low, high, ids, labels, vectors, same_label, count)
                    rows = []
                    for leaf, own in tree.reached(vectors, low, high):
                        sent = tuple(x[own].tobytes() for x in (ids, targets, labels, low, high, vectors))
                        rows.extend((leaf, part, *sent) for part in range(parts.get(leaf, 0)))
                    yield batch_of(rows, ROUTES)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in rows_of(batches, *ROUTES.names[2:], "ids", "labels", "vectors"):
                anchor, target, label, low, high = (np.frombuffer(x, np.int64) for x in row[:5])
                ids, labels = (np.frombuffer(x, np.int64) for x in row[6:8])
                scores = form.products(form.matrix(row[5]), form.matrix(row[8]))
                fits = (scores >= low[:, None]) & (scores <= high[:, None]) & ((label[:, None] == labels) == same_label) & (anchor[:, None] != ids)
                who, which = np.nonzero(fits)
                value = scores[who, which].astype(np.int64)
                order = np.lexsort((ids[which], -value, who))
                place = np.arange(len(who)) - np.searchsorted(who, who)  # rows come in order of anchors
                order = order[place < count]
                who, which, value = who[order], which[order], value[order]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[who], target[who], value, ids[which])], schema=FOUND)

        sent = anchors.mapInArrow(route, "leaf int, part int, anchors binary, targets binary, anchor_labels binary, lows binary, highs binary, anchor_vectors binary")
        found = sent.join(self.blocks, ["leaf", "part"]).select(*ROUTES.names[2:], "ids", "labels", "vectors").mapInArrow(score, "anchor_id long, target long, score long, vec_id long")
        place = F.row_number().over(Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= count)


def mine_hard_negatives(embeddings: DataFrame, anchor_every: int = ANCHOR_EVERY, positives: int = POSITIVES, negatives: int = NEGATIVES, low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT) -> DataFrame:
    """Negatives for each anchor and each of its nearest vectors of the same label.

    Anchors are the rows whose vec_id is divisible by ``anchor_every``.  A score is the inner
    product of two vectors whose components x became floor(256 x); equal scores are ordered by
    vec_id.  A negative has another label and between ``low_percent`` and ``high_percent`` of the
    positive's score.  Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score, the first ``negatives`` of each anchor and positive.

    Rows without vec_id, label or vector, or with a null or non-finite component, take no part.
    Missing components of shorter vectors count as 0.  Of rows that share a vec_id the one
    with the smallest label, then vector, counts.  Labels are whole numbers.  Empty tables and
    anchors without a match give no rows; other columns are ignored.
    """
    vectors, form = stored_vectors(embeddings)
    index = VectorIndex(vectors, form)
    anchors = vectors.where(F.col("vec_id") % anchor_every == 0)
    everything = {"target": F.col("vec_id"), "low": F.lit(LOWEST), "high": F.lit(HIGHEST)}
    liked = index.best(anchors.withColumns(everything), True, positives)
    liked = written(liked.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    windows = {
        "target": F.col("positive_id"),
        "low": F.expr("{0} div 100 + int({0} % 100 > 0)".format(f"(cast(positive_score as decimal(20)) * {low_percent})")),  # rounded up
        "high": F.expr("{0} div 100 - int({0} % 100 < 0)".format(f"(cast(positive_score as decimal(20)) * {high_percent})")),  # rounded down
    }
    asked = anchors.join(liked, anchors["vec_id"] == liked["anchor_id"]).withColumns(windows)
    found = index.best(asked.select("vec_id", "label", "vector", "target", "low", "high"), False, negatives)
    scores = liked.withColumnRenamed("positive_id", "target")
    return found.join(scores, ["anchor_id", "target"]).select("anchor_id", F.col("target").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
