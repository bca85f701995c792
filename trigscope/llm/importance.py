"""Draw documents that resemble a target, weighting them by hashed runs of words.

A document's features are its runs of one to three words.  Each falls into a bucket by its
CRC-32, and a bucket's gain says how much more frequent it is in the target than in the
corpus.  The gains add up to a document's weight; Gumbel noise on top turns "take the
highest scores" into a draw without replacement in proportion to the weights.

CRC-32 is linear but for a constant that depends on the length alone.  A byte contributes
a value given by itself and its distance from the end, so the checksum of a feature is the
XOR of table entries over its span.  Spans longer than the table are cut into blocks whose
values are moved on by the bytes behind them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigscope.llm.batches import by_bytes, read_documents, written
from trigscope.llm.passages import spans
from trigscope.sources.tables import read_table

RUN_WORDS = 3
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42

DISTANCES = 64  # rows of the position table
STEP_BYTES = 1 << 16  # span bytes looked up at a time, few enough for the processor's cache
POLYNOMIAL = np.uint32(0xEDB88320)
ONES = np.uint32(0xFFFFFFFF)

LETTERS = np.zeros(256, np.uint8)  # what a byte becomes; 0 parts words
for _low, _high, _shift in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    LETTERS[_low : _high + 1] = np.arange(_low, _high + 1) + _shift


def byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ POLYNOMIAL, table >> 1)
    return table


def position_table(distances: int) -> np.ndarray:
    """Contribution of each byte (column) at each distance from the end (row)."""
    rows = [byte_table()]
    for _ in range(distances - 1):
        rows.append(rows[0][rows[-1] & 255] ^ (rows[-1] >> 8))
    return np.stack(rows)


POSITIONS = position_table(DISTANCES)


def moved_on(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Checksum values after ``count`` more zero bytes, by repeated doubling."""
    quarters = np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    step = POSITIONS[0][quarters & 255] ^ (quarters >> 8)  # one zero byte, for each byte of a value
    out = values.copy()

    def apply(step: np.ndarray, values: np.ndarray) -> np.ndarray:
        return step[0][values & 255] ^ step[1][values >> 8 & 255] ^ step[2][values >> 16 & 255] ^ step[3][values >> 24]

    for bit in range(int(count.max(initial=0)).bit_length()):
        odd = np.flatnonzero(count >> bit & 1)
        out[odd] = apply(step, out[odd])
        step = apply(step, step)
    return out


LENGTHS = moved_on(np.full(DISTANCES + 1, ONES), np.arange(DISTANCES + 1)) ^ ONES


def block_values(octets: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """XOR of the table entries of spans no longer than the table."""
    out = np.empty(len(start), np.uint32)
    ends = np.cumsum(length)
    cuts = np.searchsorted(ends, np.arange(STEP_BYTES, ends[-1] if len(ends) else 0, STEP_BYTES))
    for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(start)]):
        if low < high:
            size = length[low:high].astype(np.int32)
            first = np.cumsum(size, dtype=np.int32) - size
            place = np.arange(first[-1] + size[-1], dtype=np.int32)
            begin = int(start[low:high].min())
            at = place + np.repeat((start[low:high] - begin).astype(np.int32) - first, size)
            distance = np.repeat(first + size - 1, size) - place
            entries = POSITIONS.ravel().take((distance << 8) | octets[begin:].take(at))
            out[low:high] = np.bitwise_xor.reduceat(entries, first)
    return out


def checksums(octets: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``octets``; no span is empty."""
    length = end - start
    out = np.empty(len(start), np.uint32)
    short = np.flatnonzero(length <= DISTANCES)
    out[short] = block_values(octets, start[short], length[short]) ^ LENGTHS[length[short]]
    for row in np.flatnonzero(length > DISTANCES):  # few, but each may hold a whole text
        behind = np.arange(0, length[row], DISTANCES)
        stop = end[row] - behind
        first = np.maximum(stop - DISTANCES, start[row])
        values = moved_on(block_values(octets, first, stop - first), behind)
        out[row] = np.bitwise_xor.reduce(values) ^ moved_on(np.array([ONES]), length[row : row + 1])[0] ^ ONES
    return out


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with one space between words, each word's start and end, and where each text's words begin."""
    raw = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
    octets = LETTERS[np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)]
    inside = octets > 0
    begins = np.cumsum(inside[1:] & ~inside[:-1])  # words begun up to each byte
    text_at = np.cumsum([0, *(len(t) + 1 for t in raw)], dtype=np.int64)
    first = np.concatenate([[0], begins])[text_at]
    keep = inside.copy()
    keep[:-1] |= inside[1:]  # the gap before a word
    octets = octets[keep]
    gaps = np.flatnonzero(octets == 0)
    octets[gaps] = 0x20
    return octets, gaps + 1, np.append(gaps[1:], len(octets))[: len(gaps)], first


def features(texts: pa.Array, run_words: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words: their buckets in order, and where each text's runs begin."""
    octets, start, end, first = words_of(texts)
    for words in range(1, run_words + 1):
        count = np.maximum(0, np.diff(first) - words + 1)
        at = spans(first[:-1], count)
        yield checksums(octets, start[at], end[at + words - 1]) % np.uint32(buckets), np.concatenate([[0], np.cumsum(count)])


def bucket_counts(docs: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts in each bucket.  One row for each bucket comes back, whatever the input's size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in by_bytes(batches):
            for found, _ in features(piece.column("text"), run_words, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})

    counted = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier the target is to use each bucket, one added to every count."""
    corpus_all, target_all, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = ((t + 1) * (corpus_all + buckets) / ((s + 1) * (target_all + buckets)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.fromiter((math.floor(1000 * math.log(r)) for r in ratio), np.int64, buckets)


def target_weights(docs: DataFrame, gains: np.ndarray, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains, of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in by_bytes(batches):
            number = np.zeros((run_words, piece.num_rows), np.int64)
            weight = np.zeros(piece.num_rows, np.int64)
            for row, (found, first) in enumerate(features(piece.column("text"), run_words, len(gains))):
                number[row] = np.diff(first)
                weight += np.diff(np.concatenate([[0], np.cumsum(gains[found])])[first])
            yield pa.RecordBatch.from_pydict({"doc_id": piece.column("doc_id"), "n_words": number[0], "n_features": number.sum(axis=0), "weight": weight})

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """A thousandfold Gumbel variate that depends on the seed and the doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Weigh all documents against the texts of ``target`` and draw ``percent`` of those with ``min_words`` words.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row: 1, 2, ... from
    the highest score down, equal scores by doc_id, and null where a document isn't drawn.
    Null and empty texts have no features and weight 0.  Repeated rows are drawn one by one;
    rows without a doc_id come last among equals.  An empty target favours rare features, and
    without documents the result is empty.
    """
    weights = target_weights(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    # Finding the ranges reads the scores once more, so they are written before.
    scored = written(weights.withColumn("score", F.col("weight") + gumbel_noise(seed)).withColumn("short", F.col("n_words") < min_words), "document-scores")
    order = [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # Sorted rows are written before they are numbered, so a lost executor can't change their order.
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(placed.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "scored-documents")
    parts = placed.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("rows"), F.count_if(~F.col("short")).alias("long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = parts.select("part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("long").over(Window.partitionBy()).alias("long"))
    rank = F.col("before") + F.col("place") - F.col("first") + 1
    drawn = rank <= F.floor(F.col("long") * percent / 100)
    return placed.join(parts, "part").select("doc_id", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth drawn by it."""
    return draw_like_target(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
