"""Drop lines that many documents share, keeping them in one document.

Two Bloom filters find the lines worth looking at: a line's hash goes into the first when
it is seen once and into the second when it is seen again.  Only lines that the second
filter knows, the suspected repeats, travel with their text to be counted exactly.

The filters are sharded by hash, so that each has a bounded size at any corpus size.
Blocks of documents send five bytes for each different line to its shard and get one bit
back.  A line that stands in every document is sent once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigscope.llm.batches import read_documents, written
from trigscope.llm.passages import batch_of, by_bucket, flags, lengthened, pack_blocks, rows_of, shortened, unpack

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SHARD_BYTES = 128 << 20  # of text for each pair of filters
BITS_PER_LINE = 16
PROBES = 4
SALTS = 16

ASKED = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("hashes", pa.binary()), ("twice", pa.binary())])
SUSPECTS = pa.schema([("block", pa.int64()), ("number", pa.int32()), ("line", pa.binary()), ("doc_ids", pa.list_(pa.int64()))])


class BloomFilter:
    """A set of 64-bit hashes that may know a few hashes too many, but never forgets one."""

    def __init__(self, expected: int):
        self.bits = 1 << max(10, (expected * BITS_PER_LINE - 1).bit_length())
        self.octets = np.zeros(self.bits // 8, np.uint8)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        probes = np.arange(PROBES, dtype=np.uint64)[:, None]
        return (hashes + probes * step) & np.uint64(self.bits - 1)

    def add(self, hashes: np.ndarray) -> None:
        at = self.places(hashes)
        np.bitwise_or.at(self.octets, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        at = self.places(hashes)
        return (self.octets[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def keys_of(text: bytes) -> list[bytes]:
    """Each line without white space at its ends and with A-Z in lower case."""
    return [line.strip() for line in text.lower().split(b"\n")]


def long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)


def holders(ids: np.ndarray, texts: list[bytes], min_chars: int) -> dict[bytes, set[int]]:
    """The block's long keys in order of appearance, each with the documents that hold it."""
    found: dict[bytes, set[int]] = {}
    for doc_id, text in zip(ids.tolist(), texts):
        for key in keys_of(text):
            if len(key) >= min_chars:
                found.setdefault(key, set()).add(doc_id)
    return {key: docs for key, docs in found.items() if long_enough(key, min_chars)}


def hashes_of(keys: dict[bytes, set[int]]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def suspected(group: pa.Table) -> pa.Table:
    """Stream the hashes of a shard through its two filters, then say which hashes the second one knows."""
    parts = [lengthened(packed) for packed in group["hashes"].to_pylist()]
    lines = sum(map(len, parts))
    once, again = BloomFilter(lines), BloomFilter(lines)
    for hashes, twice in zip(parts, group["twice"].to_pylist()):
        again.add(hashes[once.knows(hashes) | flags(twice, len(hashes))])
        once.add(hashes)
    said = [np.packbits(again.knows(hashes)).tobytes() for hashes in parts]
    return pa.table({"block": group["block"], "shard": group["shard"], "again": pa.array(said, pa.binary())})


def suspects_of(blocks: DataFrame, min_chars: int, enough: int) -> DataFrame:
    """Lines that probably occur in several documents: block, number in the block, line and some of its documents.

    Of a line's documents in one block at most ``enough`` are named, the last among them:
    that many tell whether the line is common, and which document is the last.
    """
    shards = 1 + (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // SHARD_BYTES

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, docs in rows_of(batches, "block", "docs"):
            found = holders(*unpack(docs)[1:], min_chars)
            hashes = hashes_of(found)
            twice = np.fromiter((len(docs) > 1 for docs in found.values()), bool, len(found))
            yield batch_of([(shard, block, shortened(hashes[own]), np.packbits(twice[own]).tobytes()) for shard, own in by_bucket(hashes, shards)], ASKED)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, docs, answers in rows_of(batches, "block", "docs", "answers"):
            found = holders(*unpack(docs)[1:], min_chars)
            answer_of = {a["shard"]: a["again"] for a in answers}
            again = np.zeros(len(found), bool)
            for shard, own in by_bucket(hashes_of(found), shards):
                again[own] = flags(answer_of[shard], len(own))
            rows = [(block, number, key, sorted(docs)[-enough:]) for number, (key, docs) in enumerate(found.items()) if again[number]]
            yield batch_of(rows, SUSPECTS)

    asked = blocks.select("block", "docs").mapInArrow(ask, "shard int, block long, hashes binary, twice binary")
    answers = asked.groupBy("shard").applyInArrow(suspected, "block long, shard int, again binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("shard", "again")).alias("answers"))
    return blocks.select("block", "docs").join(answers, "block").mapInArrow(name, "block long, number int, line binary, doc_ids array<long>")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, but for the document with the largest doc_id.

    Lines are compared without white space at their ends and with A-Z in lower case; shorter
    ones than ``min_chars`` code points always stay.  The last document keeps every copy of
    the line that it holds.  Returns all rows and columns with the remaining lines as ``text``
    and adds ``n_lines`` (before dropping) and ``n_dropped``; existing columns of these names are
    replaced.  Null and empty texts have one empty line and come out empty.  Rows that share a
    doc_id count as one document, and so do those without one, which come after all others.
    """
    docs = docs.drop("n_lines", "n_dropped")
    blocks = written(pack_blocks(docs), "line-blocks")
    suspects = written(suspects_of(blocks, min_chars, min_documents), "repeated-lines")
    held = suspects.select("line", F.explode("doc_ids").alias("doc_id")).distinct()
    common = held.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_documents)
    # A line that every block holds has one suspect in each: salts spread them over several tasks.
    common = common.select("line", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    told = suspects.select("block", "number", "line", F.pmod("block", F.lit(SALTS)).cast("int").alias("salt")).join(common, ["line", "salt"])
    told = told.groupBy("block").agg(F.collect_list(F.struct("number", "keeper")).alias("told"))
    names = docs.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed, verdicts in rows_of(batches, "docs", "told"):
            batch, ids, texts = unpack(packed)
            keeper: dict[bytes, int] = {}
            if verdicts:
                keys = list(holders(ids, texts, min_chars))
                keeper = {keys[v["number"]]: v["keeper"] for v in verdicts}
            kept, n_lines, n_dropped = [], [], []
            for doc_id, text in zip(ids.tolist(), texts):
                lines = text.split(b"\n")
                left = [line for line, key in zip(lines, keys_of(text)) if keeper.get(key, doc_id) == doc_id] if keeper else lines
                kept.append(b"\n".join(left))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(left))
            columns = {name: batch.column(name) for name in names} | {
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_lines": pa.array(n_lines, pa.int64()),
                "n_dropped": pa.array(n_dropped, pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return blocks.select("block", "docs").join(told, "block", "left").mapInArrow(apply, ", ".join([*fields, "n_lines long", "n_dropped long"]))


def repeated_line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, dropped lines and a digest of the kept text for every document."""
    kept = drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
