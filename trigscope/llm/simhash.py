"""SimHash near-duplicates through an index on byte positions.

Two 64-bit fingerprints that differ in at most d bits agree in at least 8 - d of their
8 bytes.  The index lists fingerprints under the bytes they hold at a few positions;
for two that meet there, all shared positional bytes are tallied, pairs under the
guaranteed minimum are dropped, and the rest are verified bit by bit.

One byte alone would put every 256th fingerprint into one list.  The index therefore
uses three positions at a time, chosen so that any four shared positions contain one
of the triples: 20 lists for each fingerprint, each over 24 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigscope.llm.batches import map_slices, read_documents, written
from trigscope.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Up to this many fingerprints of one list are compared with each other; more meet at shared midpoints.
COMPARED = 512
SLICE = 1 << 20


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is 1 if it is set in over half of their hashes.

    ASCII letters are lower-cased and words split at ASCII white space.  A text with
    fewer words has its whole sequence as the one shingle; a text without words gives 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, SLICE):
        octets = np.array(hashes[at : at + SLICE], dtype=np.uint64).astype(">u8").view(np.uint8)
        ones += np.unpackbits(octets).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row; null texts count as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([fingerprint(text, words) for text in batch.column("text").to_pylist()], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], names=["doc_id", "bits"])

    return map_slices(docs.select("doc_id", "text"), run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of the 8 byte positions such that any 4 positions contain at least one of them.

    The positions form three classes; the triples lie in one class or have two members
    in one class and the third in the next.
    """
    triples = []
    for triple in combinations(range(8), 3):
        count = [sum(p % 3 == c for p in triple) for c in range(3)]
        if 3 in count or any(count[c] == 2 and count[(c + 1) % 3] == 1 for c in range(3)):
            triples.append(triple)
    return triples


def byte_at(position: int) -> F.Column:
    return F.shiftrightunsigned("bits", 8 * position).bitwiseAND(F.lit(0xFF))


def index_keys() -> F.Column:
    keys = []
    for number, (x, y, z) in enumerate(position_triples()):
        keys.append(F.lit(number << 24) + F.shiftleft(byte_at(x), 16) + F.shiftleft(byte_at(y), 8) + byte_at(z))
    return F.array(*keys)


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index for each of n nodes under the links a-b."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, jumped := label[label]):
            label = jumped
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def near_pairs(bits: np.ndarray, i: np.ndarray, j: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and differ in at most ``max_bits`` bits."""
    differing = bits[i] ^ bits[j]
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    passed = shared >= 8 - max_bits
    passed[passed] = np.bitwise_count(differing[passed]) <= max_bits
    return passed


def link_runs(key: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Components among fingerprints sorted by key; only those under one key are compared."""
    n = len(key)
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    length = np.diff(np.concatenate([starts, [n]]))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    room = np.repeat(np.where(length <= COMPARED, starts + length, 0), length)  # end of the node's run
    here = np.flatnonzero(room - np.arange(n) > 1)
    label, step = np.arange(n), 1
    while len(here):
        near = near_pairs(bits, here, here + step, max_bits)
        left.append(here[near])
        right.append(here[near] + step)
        if sum(map(len, left)) > SLICE:  # fold what is known so far into one link for each node
            label = local_components(n, np.concatenate([np.arange(n), *left]), np.concatenate([label, *right]))
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        step += 1
        here = here[room[here] - here > step]
    for start, size in zip(starts[length > COMPARED].tolist(), length[length > COMPARED].tolist()):
        for a, b in midpoint_links(bits[start : start + size], max_bits):
            label = local_components(n, np.concatenate([np.arange(n), a + start]), np.concatenate([label, b + start]))
    return local_components(n, np.concatenate([np.arange(n), *left]), np.concatenate([label, *right]))


def midpoint_links(bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints at most ``max_bits`` apart, in time linear in their number.

    Two such fingerprints have a midpoint that each reaches by changing half as many
    bits, and all that reach one midpoint are that close.  Bits equal in the whole list stay.
    """
    spread = int(np.bitwise_or.reduce(bits ^ bits[0]))
    single = [1 << i for i in range(64) if spread >> i & 1]
    masks = np.array([sum(c) for k in range((max_bits + 1) // 2 + 1) for c in combinations(single, k)], dtype=np.uint64)
    rounds = 1 + len(bits) * len(masks) // (2 * SLICE)
    for part in range(rounds):
        points, nodes = [], []
        for at in range(0, len(masks), 32):
            point = (bits[:, None] ^ masks[None, at : at + 32]).ravel()
            chosen = np.flatnonzero((point * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(rounds) == part)
            points.append(point[chosen])
            nodes.append(chosen // len(masks[at : at + 32]))
        point, node = np.concatenate(points), np.concatenate(nodes)
        order = np.argsort(point)
        point, node = point[order], node[order]
        same = np.flatnonzero(point[1:] == point[:-1])
        a, b = node[same], node[same + 1]
        if max_bits % 2:  # half of an odd distance is rounded up, so such pairs are verified
            near = near_pairs(bits, a, b, max_bits)
            a, b = a[near], b[near]
        yield a, b


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``: the smallest doc_id reachable over near fingerprints.

    Fingerprints are linked if they differ in at most ``max_bits`` (2 or 4) bits.  Equal
    fingerprints enter the index once, so copies never meet each other.  Repeated rows
    give repeated results; rows without a doc_id are left out; other columns are ignored.
    """
    if max_bits not in (2, 4):
        raise ValueError("max_bits must be 2 or 4")
    marked = written(fingerprints(docs.where("doc_id is not null"), words), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    postings = distinct.select(F.explode(index_keys()).alias("key"), "bits", "first_id")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = postings.repartition(partitions, "key").sortWithinPartitions("key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, bits, first = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate([key, batch.column("key").to_numpy()])
            bits = np.concatenate([bits, batch.column("bits").to_numpy().view(np.uint64)])
            first = np.concatenate([first, batch.column("first_id").to_numpy()])
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last list may go on
            if cut:
                yield linked(key[:cut], bits[:cut], first[:cut])
                key, bits, first = key[cut:], bits[cut:], first[cut:]
        if len(key):
            yield linked(key, bits, first)

    def linked(key: np.ndarray, bits: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        label = link_runs(key, bits, max_bits)
        tied = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(first[tied]), pa.array(first[label[tied]])], names=["a", "b"])

    groups = connected_components(postings.mapInArrow(link, "a long, b long"))
    classes = distinct.join(groups, F.col("first_id") == F.col("node"), "left").select("bits", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(classes, "bits").select("doc_id", "bits", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = similar_documents(read_documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
