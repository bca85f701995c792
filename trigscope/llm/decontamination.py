"""Find benchmark items that leaked into documents, by greedy string tiling.

Documents and test items are joined on shared seeds, runs of a few words.  Each pair
that shares one is tiled: the longest match between words not yet marked is marked, again and
again, until no match of the minimum length is left.  Running Karp-Rabin hashes find the
matches of a given length.  The share of the test's words under tiles tells whether the
item leaked, also if its passages stand in another order in the document.

In scripts that don't part words by spaces (Chinese, Japanese, Thai, Lao, Burmese, Khmer) each character is a word.
An item shorter than a tile is looked for whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from trigscope.llm.batches import by_bytes, read_documents
from trigscope.llm.passages import spans
from trigscope.llm.rolling import BYTE_VALUES, PrefixHash, mixed
from trigscope.sources.tables import read_table

TILE_WORDS = 5
COVERAGE = 0.5
# Words of test items broadcast at a time; larger benchmarks take more passes over the documents.
ITEM_WORDS = 1_000_000

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def normal(text: str) -> bytes:
    """Lower case, with the characters of unspaced scripts set apart."""
    return (text if text.isascii() else UNSPACED.sub(r" \1 ", text)).lower().encode()


def word_values(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case without punctuation, and where each text's words begin."""
    lowered = [normal(t) for t in texts]
    octets = np.frombuffer(b" " + b" ".join(lowered) + b" ", np.uint8)
    letter = LETTER[octets]
    start = np.flatnonzero(~letter[:-1] & letter[1:]) + 1
    end = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    texts_at = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lowered], dtype=np.int64)])
    return mixed(PrefixHash(BYTE_VALUES[octets]).ranges(start, end)), np.searchsorted(start, texts_at + 1)


def free_grams(words: np.ndarray, marked: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions from which ``size`` words are unmarked, with their running hashes."""
    busy = np.concatenate([[0], np.cumsum(marked)])
    at = np.flatnonzero(busy[size:] == busy[: max(0, len(busy) - size)])
    return at, PrefixHash(words).grams(size)[at]


def shared_grams(test: np.ndarray, text: np.ndarray, test_marked: np.ndarray, text_marked: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Unmarked runs of ``size`` words that both sequences hold.

    Returns the test's positions ordered by hash, the text's positions that have a partner, and for each of
    these the range of its partners in the first list.
    """
    a, a_hash = free_grams(test, test_marked, size)
    b, b_hash = free_grams(text, text_marked, size)
    order = np.argsort(a_hash, kind="stable")
    low, high = np.searchsorted(a_hash[order], b_hash, "left"), np.searchsorted(a_hash[order], b_hash, "right")
    hit = high > low
    return a[order], b[hit], low[hit], high[hit]


def tiles(test: np.ndarray, text: np.ndarray, minimum: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: (test start, text start, length), longest first.

    Of equally long matches the one that starts first in the text goes first, then first in the test.
    """
    found = []
    test_marked, text_marked = np.zeros(len(test), bool), np.zeros(len(text), bool)
    size = min(len(test), len(text))
    while size >= minimum:
        a, b, low, high = shared_grams(test, text, test_marked, text_marked, size)
        if not len(b):  # the longest match is shorter: halve the gap to the minimum by Karp-Rabin tests
            shortest, longest = minimum - 1, size - 1
            while shortest < longest:
                middle = (shortest + longest + 1) // 2
                if len(shared_grams(test, text, test_marked, text_marked, middle)[1]):
                    shortest = middle
                else:
                    longest = middle - 1
            size = shortest
            continue
        passed: dict[int, int] = {}  # partners that are marked stay so and are passed once
        text_end = 0
        for j, first, last in zip(b.tolist(), low.tolist(), high.tolist()):
            if j < text_end:
                continue
            at = passed.get(first, first)
            while at < last and test_marked[a[at] : a[at] + size].any():
                at += 1
            passed[first] = at
            for i in a[at:last].tolist():
                if not test_marked[i : i + size].any() and np.array_equal(test[i : i + size], text[j : j + size]):
                    test_marked[i : i + size] = text_marked[j : j + size] = True
                    found.append((i, j, size))
                    text_end = j + size
                    break
        size -= 1
    return found


def item_blocks(items: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Items in blocks of at most ``ITEM_WORDS`` words (or one longer item): ids, words, offsets."""
    ids, texts, size = [], [], 0
    for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
        more = len(WORDS.findall(normal(row["text"])))
        if ids and size + more > ITEM_WORDS:
            yield ids, *word_values(texts)
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += more
    if ids:
        yield ids, *word_values(texts)


def leaked_items(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE, tile_words: int = TILE_WORDS) -> DataFrame:
    """Pairs of document and test item whose tiles cover at least ``coverage`` of the item's words.

    Returns ``doc_id``, ``item_id``, ``coverage``, ``n_tiles`` and ``longest`` (words).  Null and
    empty texts match nothing; an item with fewer than ``tile_words`` words matches where it stands whole.
    Repeated rows on either side give repeated pairs; other columns are ignored.
    """
    spark = docs.sparkSession
    item_type = items.schema["item_id"].dataType
    ddl = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_type.simpleString()}, coverage double, n_tiles int, longest int"
    kinds = [to_arrow_type(item_type), pa.float64(), pa.int32(), pa.int32()]
    texts = docs.where("text is not null").select("doc_id", "text")
    out = spark.createDataFrame([], ddl)
    for block in item_blocks(items):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, words, offsets = shared.value
            length = np.diff(offsets)
            seeds = []  # of items with at least as many words as a tile, and of shorter ones by their length
            for size in np.unique(np.minimum(length[length > 0], tile_words)).tolist():
                grams = np.where(np.minimum(length, tile_words) == size, length - size + 1, 0)
                seed = PrefixHash(words).grams(size)[spans(offsets[:-1], grams)]
                order = np.argsort(seed, kind="stable")
                seeds.append((size, seed[order], np.repeat(np.arange(len(ids)), grams)[order]))
            for piece in by_bytes(batches, budget=1 << 20):
                text_words, text_offsets = word_values(piece.column("text").to_pylist())
                pairs = [np.zeros((2, 0), np.int64)]
                for size, seed, owner in seeds:
                    own = PrefixHash(text_words).grams(size)
                    low = np.searchsorted(seed, own)
                    hit = np.flatnonzero(seed[np.minimum(low, len(seed) - 1)] == own)
                    doc, low = np.unique(np.stack([np.searchsorted(text_offsets, hit, "right") - 1, low[hit]]), axis=1)
                    count = np.searchsorted(seed, seed[low], "right") - low
                    pairs.append(np.unique(np.stack([np.repeat(doc, count), owner[spans(low, count)]]), axis=1))
                leaks = []
                for d, item in np.concatenate(pairs, axis=1).T.tolist():
                    test = words[offsets[item] : offsets[item + 1]]
                    found = tiles(test, text_words[text_offsets[d] : text_offsets[d + 1]], min(tile_words, len(test)))
                    covered = sum(length for _, _, length in found) / len(test)
                    if covered >= coverage:
                        leaks.append((d, ids[item], covered, len(found), found[0][2]))
                doc, *values = zip(*leaks) if leaks else [()] * 5
                columns = [pa.array(v, kind) for v, kind in zip(values, kinds)]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id").take(pa.array(doc, pa.int64())), *columns], names=["doc_id", "item_id", "coverage", "n_tiles", "longest"])

        out = out.unionAll(texts.mapInArrow(search, ddl))
    return out


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item's words in passages of five words or more."""
    return leaked_items(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
