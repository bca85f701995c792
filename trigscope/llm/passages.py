"""Find passages that repeat anywhere in a corpus, without comparing all pairs of texts.

A repeat is a window of W symbols (words or bytes) that occurs twice.  Every window
is filed under its anchor, the smallest hash among the short grams inside it, so equal
windows always have equal anchors, wherever they stand.  Neighbouring windows mostly
share an anchor and form one passage.  The work goes in four steps:

1. Documents are packed into blocks of bounded size, written once to shared storage.
2. Blocks send their anchors to buckets by hash; a bucket answers with those that occur twice.
3. Blocks send the passages with such anchors, and the text they need, to the same kind
   of bucket. Copies of one passage are merged there, and a matcher decides which
   windows of the different passages occurred earlier.  An anchor with very many different
   passages, such as one in a short line that a tenth of all documents share, is split:
   its windows travel one by one to buckets chosen by a hash of the whole window.
4. Blocks receive the repeated windows and cut them out.

A block sends each passage once, whatever the number of its documents that hold it, so
a passage shared by a third of the corpus brings one row for each block. The number of buckets
follows the size of the input; nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigscope.llm.batches import by_bytes, written
from trigscope.llm.rolling import BYTE_VALUES, PrefixHash, mixed, sliding_min

BLOCK_BYTES = 1 << 20
BUCKET_BYTES = 8 << 20
PART_BYTES = 1 << 20  # of symbols that a bucket matches at a time
CROWD = 4096  # different passages of one anchor that still go to one bucket, about a megabyte
LAST_ID = np.iinfo(np.int64).max

# Different passages in order of appearance -> for each of their windows, whether it occurred earlier.
Matcher = Callable[["PassageSet"], np.ndarray]


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat."""

    window: int
    gram: int
    within_document: bool  # whether an earlier place in the same document counts
    symbols: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]  # texts -> their symbols in a row, offsets of the texts
    kind: type  # NumPy type of a symbol: np.uint8 for bytes, np.uint64 for hashes

    def values(self, symbols: np.ndarray) -> np.ndarray:
        return BYTE_VALUES[symbols] if self.kind is np.uint8 else symbols


@dataclass
class PassageSet:
    """Passages with their symbols one after the other; passage i has ``count[i]`` windows."""

    rule: Repeats
    anchor: np.ndarray
    digest: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray  # first window's position in its block
    count: np.ndarray
    loops: np.ndarray  # whether the anchor's gram occurs more than once
    symbols: np.ndarray

    @property
    def length(self) -> np.ndarray:
        return self.count + self.rule.window - 1

    @property
    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.length)])

    @classmethod
    def received(cls, rule: Repeats, doc_id: np.ndarray, start: np.ndarray, count: np.ndarray, symbols: np.ndarray) -> PassageSet:
        """Passages as a bucket gets them: anchors and digests follow from the symbols."""
        found = cls(rule, start, start, doc_id, start.astype(np.int64), count.astype(np.int64), start, symbols)
        begin = found.offsets[:-1]
        hashes = PrefixHash(rule.values(symbols))
        grams = np.full(len(symbols), np.iinfo(np.uint64).max, np.uint64)
        inside = spans(begin, found.length - rule.gram + 1)  # grams that don't run into the next passage
        grams[inside] = hashes.grams(rule.gram)[inside]
        found.anchor = np.minimum.reduceat(grams, begin)
        found.loops = np.add.reduceat(grams == np.repeat(found.anchor, found.length), begin, dtype=np.int32) > 1
        found.digest = hashes.ranges(begin, found.offsets[1:])
        return found

    @classmethod
    def together(cls, sets: list[PassageSet]) -> PassageSet:
        fields = ("anchor", "digest", "doc_id", "start", "count", "loops", "symbols")
        return cls(sets[0].rule, *(np.concatenate([getattr(s, f) for s in sets]) for f in fields))

    def windows(self, rows: np.ndarray) -> PassageSet:
        """Every window of some of a block's passages as a passage of its own, under its own hash instead of an anchor."""
        start = spans(self.start[rows], self.count[rows])
        digest = PrefixHash(self.rule.values(self.symbols)).ranges(start, start + self.rule.window)
        return PassageSet(self.rule, mixed(digest), digest, np.repeat(self.doc_id[rows], self.count[rows]), start, np.ones_like(start), np.zeros(len(start), bool), self.symbols)

    def take(self, rows: np.ndarray) -> PassageSet:
        fields = (getattr(self, f)[rows] for f in ("anchor", "digest", "doc_id", "start", "count", "loops"))
        return PassageSet(self.rule, *fields, self.symbols[spans(self.offsets[rows], self.length[rows])])


def spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of several ranges in a row."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)


def pack_blocks(docs: DataFrame) -> DataFrame:
    """``block``, ``n_bytes`` and the packed documents, about a megabyte of text in each row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=5))
        for number, piece in enumerate(by_bytes(batches, budget=BLOCK_BYTES)):
            piece = pa.RecordBatch.from_arrays([pa.concat_arrays([c]) for c in piece.columns], names=piece.schema.names)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, piece.schema, options=options) as stream:
                stream.write_batch(piece)
            yield pa.RecordBatch.from_pydict({"block": [first + number], "n_bytes": [piece.nbytes], "docs": [sink.getvalue().to_pybytes()]})

    return docs.mapInArrow(pack, "block long, n_bytes long, docs binary")


def unpack(docs: bytes) -> tuple[pa.RecordBatch, np.ndarray, list[bytes]]:
    """A block's documents, their ids (null ids last) and their texts (null as empty)."""
    batch = pa.ipc.open_stream(docs).read_next_batch()
    ids = pc.fill_null(batch.column("doc_id").cast(pa.int64()), LAST_ID).to_numpy(zero_copy_only=False)
    return batch, ids, pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()


def passages(ids: np.ndarray, texts: list[bytes], rule: Repeats) -> PassageSet:
    """All passages of a block, in order of documents and positions."""
    symbols, offsets = rule.symbols(texts)
    hashes = PrefixHash(rule.values(symbols))
    grams = hashes.grams(rule.gram)
    low = sliding_min(grams, rule.window - rule.gram + 1)
    whole = np.maximum(0, np.diff(offsets) - rule.window + 1)
    at = spans(offsets[:-1], whole)  # windows that lie in one document
    anchor, doc = low[at], np.repeat(np.arange(len(ids)), whole)
    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(at)), bool), (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]))
    count = np.diff(np.concatenate([new, [len(at)]]))
    start = at[new]
    loops = np.zeros(len(new), bool)
    if rule.within_document and len(new):
        inside = count + rule.window - rule.gram
        same = grams[spans(start, inside)] == np.repeat(anchor[new], inside)
        loops = np.add.reduceat(same, np.cumsum(inside) - inside, dtype=np.int32) > 1
    return PassageSet(rule, anchor[new], hashes.ranges(start, start + count + rule.window - 1), ids[doc[new]], start, count, loops, symbols)


def earliest(found: PassageSet, within_document: bool) -> tuple[np.ndarray, np.ndarray]:
    """Passages to match, and passages that are copies of one that comes earlier.

    Where only other documents count, copies inside the earliest document are matched too.
    """
    order = np.lexsort((np.arange(len(found.start)), found.doc_id, found.digest))
    digest, doc_id = found.digest[order], found.doc_id[order]
    head = np.concatenate([np.ones(min(1, len(order)), bool), digest[1:] != digest[:-1]])
    copy = ~head
    if not within_document:
        copy &= doc_id != doc_id[np.flatnonzero(head)][np.cumsum(head) - 1]
    return np.sort(order[~copy]), np.sort(order[copy])


def open_parts(found: PassageSet, first: np.ndarray, part_bytes: int) -> Iterator[np.ndarray]:
    """Passages that must be matched, in parts of bounded size; those that share an anchor stay together.

    A passage alone under its anchor has nothing to be compared with, unless it repeats itself.
    Neither have single windows among themselves, as equal ones are copies.
    """
    _, number, share = np.unique(found.anchor[first], return_inverse=True, return_counts=True)
    longest = np.zeros(len(share), np.int64)
    np.maximum.at(longest, number, found.count[first])
    chosen = np.flatnonzero(((share[number] > 1) | found.loops[first]) & (longest[number] > 1))
    sizes = np.bincount(number[chosen], found.length[first[chosen]], len(share)) * np.dtype(found.rule.kind).itemsize
    part = (np.cumsum(sizes) // part_bytes)[number[chosen]]
    order = np.argsort(part, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(own):
            yield first[chosen[own]]


def by_bucket(anchor: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Buckets that anchors belong to, with the anchors' places in order."""
    bucket = ((anchor >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(part):
            yield int(bucket[part[0]]), part


def repeated_windows(blocks: DataFrame, rule: Repeats, match: Matcher) -> DataFrame:
    """``block`` and ``windows``: packed (start, count) pairs of windows that occurred earlier."""
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    buckets, crowd, part_bytes = 1 + total // BUCKET_BYTES, CROWD, PART_BYTES

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, docs in rows_of(batches, "block", "docs"):
            found = passages(*unpack(docs)[1:], rule)
            anchor, place, times = np.unique(found.anchor, return_inverse=True, return_counts=True)
            np.add.at(times, place, found.loops)
            twice = times > 1
            shared = np.flatnonzero(twice[place])
            different = np.bincount(place[shared[np.unique(found.digest[shared], return_index=True)[1]]], minlength=len(anchor)).astype(np.int32)
            rows = [(bucket, block, shortened(anchor[own]), np.packbits(twice[own]).tobytes(), different[own][twice[own]].tobytes()) for bucket, own in by_bucket(anchor, buckets)]
            yield batch_of(rows, ANCHORS)

    def answer(group: pa.Table) -> pa.Table:
        parts = [lengthened(a) for a in group["anchors"].to_pylist()]
        anchor = np.concatenate(parts)
        again = np.concatenate([flags(twice, len(part)) for twice, part in zip(group["twice"].to_pylist(), parts)])
        different = np.ones(len(anchor), np.int64)
        different[again] = np.frombuffer(b"".join(group["different"].to_pylist()), np.int32)
        order = np.argsort(anchor)
        same = anchor[order][1:] == anchor[order][:-1]
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        crowded = np.empty(len(anchor), bool)
        number = np.concatenate([[0], np.cumsum(~same)])
        crowded[order] = (np.bincount(number, different[order]) > crowd)[number]
        ends = np.cumsum([len(p) for p in parts])[:-1]
        said = [np.packbits(part).tobytes() for part in np.split(again, ends)]
        split = [np.packbits(part).tobytes() if part.any() else None for part in np.split(crowded, ends)]
        return pa.table({"block": group["block"], "bucket": group["bucket"], "again": pa.array(said, pa.binary()), "crowded": pa.array(split, pa.binary())})

    asked = blocks.select("block", "docs").mapInArrow(send_anchors, "bucket int, block long, anchors binary, twice binary, different binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket int, again binary, crowded binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "again", "crowded")).alias("answers"))

    def send_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, docs, said in rows_of(batches, "block", "docs", "answers"):
            found = passages(*unpack(docs)[1:], rule)
            answer_of = {a["bucket"]: a for a in said}
            anchor = np.unique(found.anchor)
            repeated, crowded = np.zeros((2, len(anchor)), bool)
            for bucket, own in by_bucket(anchor, buckets):
                repeated[own] = flags(answer_of[bucket]["again"], len(own))
                if answer_of[bucket]["crowded"]:
                    crowded[own] = flags(answer_of[bucket]["crowded"], len(own))
            first, _ = earliest(found, rule.within_document)
            place = np.searchsorted(anchor, found.anchor[first])
            rows = letters(block, found, first[repeated[place] & ~crowded[place]])
            if crowded.any():
                single = found.windows(first[crowded[place]])
                once, copies = earliest(single, rule.within_document)
                rows += letters(block, single, once)
                if len(copies):  # these are decided here and only pass through a bucket
                    start = single.start[copies]
                    new = np.flatnonzero(np.diff(start, prepend=-2) > 1)
                    rows.append((block % buckets, block, None, start[new].astype(np.int32).tobytes(), np.diff(new, append=len(start)).astype(np.int32).tobytes(), None))
            yield batch_of(rows, PASSAGES)

    def letters(block: int, found: PassageSet, chosen: np.ndarray) -> list[tuple]:
        rows = []
        for bucket, own in by_bucket(found.anchor[chosen], buckets):
            own = chosen[own]
            text = found.symbols[spans(found.start[own], found.length[own])]
            rows.append((bucket, block, found.doc_id[own].tobytes(), found.start[own].astype(np.int32).tobytes(), found.count[own].astype(np.int32).tobytes(), zstandard.compress(text.tobytes(), 3)))
        return rows

    def decide(group: pa.Table) -> pa.Table:
        decided = group.filter(pc.is_null(group["symbols"]))
        done = batch_of([(b, start + count) for b, start, count in zip(*(decided[c].to_pylist() for c in ("block", "start", "count")))], WINDOWS)
        group = group.filter(pc.is_valid(group["symbols"]))
        if not len(group):
            return pa.Table.from_batches([done])
        # Letters are hashed a few at a time, so that only the bucket's symbols are held, not what is derived from each.
        sets, letters, held = [], [], 0
        for row in range(len(group)):
            letters.append([group[c][row].as_py() for c in ("doc_id", "start", "count")] + [zstandard.decompress(group["symbols"][row].as_py())])
            if row == len(group) - 1 or (held := held + len(letters[-1][3])) > part_bytes:
                doc_id, start, count, symbols = (np.frombuffer(b"".join(column), kind) for column, kind in zip(zip(*letters), (np.int64, np.int32, np.int32, rule.kind)))
                sets.append(PassageSet.received(rule, doc_id, start, count, symbols))
                letters, held = [], 0
        found = PassageSet.together(sets)
        block = np.repeat(group["block"].to_numpy(), [len(x) // 8 for x in group["doc_id"].to_pylist()])
        del sets
        first, copies = earliest(found, rule.within_document)
        runs = [(block[copies], found.start[copies], found.count[copies])]
        for part in open_parts(found, first, part_bytes):
            part = part[np.lexsort((found.start[part], block[part], found.doc_id[part]))]
            some = found.take(part)
            seen = match(some)
            # Neighbouring windows of one passage become one run.
            where = np.flatnonzero(seen)
            passage = np.repeat(part, some.count)[where]
            new = np.flatnonzero(np.concatenate([np.ones(min(1, len(where)), bool), (np.diff(where) > 1) | (np.diff(passage) != 0)]))
            runs.append((block[passage[new]], spans(some.start, some.count)[where[new]], np.diff(np.concatenate([new, [len(where)]]))))
        owner, start, count = (np.concatenate(column) for column in zip(*runs))
        order = np.argsort(owner, kind="stable")
        parts = [p for p in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if len(p)]
        return pa.Table.from_batches([done, batch_of([(int(owner[p[0]]), np.stack([start[p], count[p]]).astype(np.int32).tobytes()) for p in parts], WINDOWS)])

    sent = blocks.select("block", "docs").join(answers, "block").mapInArrow(send_passages, "bucket int, block long, doc_id binary, start binary, count binary, symbols binary")
    return sent.groupBy("bucket").applyInArrow(decide, "block long, windows binary")


ANCHORS = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("anchors", pa.binary()), ("twice", pa.binary()), ("different", pa.binary())])
PASSAGES = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), *((f, pa.binary()) for f in ("doc_id", "start", "count", "symbols"))])
WINDOWS = pa.schema([("block", pa.int64()), ("windows", pa.binary())])


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def flags(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)


def rows_of(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Rows one at a time, so that only one block is unpacked."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(batch.column(c)[i].as_py() for c in columns)


def shortened(anchors: np.ndarray) -> bytes:
    """The 40 bits of each anchor that its bucket doesn't already tell."""
    return np.ascontiguousarray(anchors.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def lengthened(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def cut_repeats(docs: DataFrame, rule: Repeats, match: Matcher, cut: Callable[[bytes, np.ndarray], tuple[bytes, int]], kind: str) -> DataFrame:
    """All rows and columns of ``docs`` with the repeated windows cut out of ``text``.

    ``cut(text, removed symbols)`` returns what is kept and the text's number of symbols;
    ``kind`` is the type of the kept text.  Added are ``n_symbols`` and ``removed``, the
    (start, length) runs of removed symbols; existing columns of these names are replaced.
    """
    docs = docs.drop("n_symbols", "removed")
    blocks = written(pack_blocks(docs), "document-blocks")
    found = repeated_windows(blocks, rule, match).groupBy("block").agg(F.collect_list("windows").alias("windows"))
    names = docs.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed, windows in rows_of(batches, "docs", "windows"):
            batch, ids, texts = unpack(packed)
            own = passages(ids, texts, rule)
            _, copies = earliest(own, rule.within_document)
            _, offsets = rule.symbols(texts)
            edges = np.zeros(offsets[-1] + 1, np.int32)
            pairs = [np.frombuffer(w, np.int32).reshape(2, -1) for w in windows or []]
            pairs.append(np.stack([own.start[copies], own.count[copies]]).astype(np.int32))
            start, count = np.concatenate(pairs, axis=1)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + count + rule.window - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept, sizes, runs = [], [], []
            for text, a, b in zip(texts, offsets, offsets[1:]):
                left, size = cut(text, gone[a:b])
                edge = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False))
                kept.append(left)
                sizes.append(size)
                runs.append([{"start": x, "length": y - x} for x, y in edge.reshape(-1, 2).tolist()])
            columns = {name: batch.column(name) for name in names} | {
                "text": pa.array(kept, pa.string() if kind == "string" else pa.binary()),
                "n_symbols": pa.array(sizes, pa.int64()),
                "removed": pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
            }
            yield pa.RecordBatch.from_pydict(columns)

    fields = [f"`{f.name}` {kind if f.name == 'text' else f.dataType.simpleString()}" for f in docs.schema]
    ddl = ", ".join([*fields, "n_symbols long", "removed array<struct<start: long, length: long>>"])
    return blocks.select("block", "docs").join(found, "block", "left").mapInArrow(apply, ddl)


def removed_symbols() -> F.Column:
    """Total length of a document's removed runs."""
    return F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["length"])
