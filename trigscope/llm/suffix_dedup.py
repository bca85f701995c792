"""Cut out byte strings that occur in an earlier document, found with a suffix sort.

Suffixes are put in order by a merge sort whose comparisons take logarithmic time:
prefix polynomial hashes and a binary search find how far two suffixes agree, and the
next byte decides.  Suffixes are dealt beforehand into classes that share an anchor and
their outer bytes, so each merge is short.  Equal windows end up side by side and are then compared byte by byte, so a
collision of hashes can't remove anything.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigscope.llm.batches import read_documents
from trigscope.llm.passages import PassageSet, Repeats, cut_repeats, removed_symbols, spans
from trigscope.llm.rolling import BYTE_VALUES, PrefixHash, mixed

WINDOW_BYTES = 50
HEAD = 8


class SuffixOrder:
    """Suffixes of a text compared over their first ``window`` bytes."""

    def __init__(self, text: np.ndarray, start: np.ndarray, window: int):
        self.text, self.start, self.window = text, start, window
        self.hashes = PrefixHash(BYTE_VALUES[text])
        padded = np.concatenate([text, np.zeros(HEAD, np.uint8)])
        # The first bytes as one number settle most comparisons.
        self.head = np.ndarray(len(text) + 1, ">u8", padded, strides=(1,))[start].astype(np.uint64)

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of positions a and b, up to the window."""
        sums, scale = self.hashes.sums, self.hashes.inverse
        whole = (sums[a + self.window] - sums[a]) * scale[a] == (sums[b + self.window] - sums[b]) * scale[b]
        out = np.where(whole, self.window, 0)
        rest = np.flatnonzero(~whole)
        a, b, length = a[rest], b[rest], out[rest]
        a_sum, a_scale, b_sum, b_scale = sums[a], scale[a], sums[b], scale[b]
        step = 1 << (self.window.bit_length() - 1)
        while step and len(rest):
            tried = np.minimum(length + step, self.window)
            equal = (sums[a + tried] - a_sum) * a_scale == (sums[b + tried] - b_sum) * b_scale
            length = np.where(equal, tried, length)
            step >>= 1
        out[rest] = length
        return out

    def before(self, x: np.ndarray, y: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix x comes before suffix y; ``ties`` answers for equal ones."""
        out = self.head[x] < self.head[y]
        same = np.flatnonzero(self.head[x] == self.head[y])
        if len(same):
            a, b = self.start[x[same]], self.start[y[same]]
            length = self.agreement(a, b)
            inside = length < self.window
            last = np.where(inside, length, 0)
            out[same] = np.where(inside, self.text[a + last] < self.text[b + last], ties[same])
        return out

    def sorted(self, group: np.ndarray) -> np.ndarray:
        """Merge sort of the suffixes of each group; all merges of one width run together."""
        order = np.argsort(group, kind="stable")
        place = np.arange(len(order))
        new = np.concatenate([np.ones(min(1, len(order)), bool), group[order[1:]] != group[order[:-1]]])
        begin = np.flatnonzero(new)[np.cumsum(new) - 1]
        size = np.diff(np.concatenate([np.flatnonzero(new), [len(order)]]))[np.cumsum(new) - 1]
        width = 1
        while len(at := np.flatnonzero(size > width)):
            end, inside = begin[at] + size[at], place[at] - begin[at]
            run = inside // width
            right = run % 2 == 1
            base = np.minimum(begin[at] + np.where(right, run - 1, run + 1) * width, end)  # the run each suffix is merged with
            low, high = base.copy(), np.minimum(base + width, end)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                other = self.before(order[middle], order[at[open_]], right[open_])
                low[open_] = np.where(other, middle + 1, low[open_])
                high[open_] = np.where(other, high[open_], middle)
            merged = order.copy()
            merged[begin[at] + (run - right) * width + inside % width + (low - base)] = order[at]
            order, width = merged, width * 2
        return order


def classes(found: PassageSet, start: np.ndarray) -> np.ndarray:
    """A number for each window's class: equal windows share an anchor, its distance, and their first and last bytes."""
    anchor = np.repeat(found.anchor, found.length)
    grams = PrefixHash(found.rule.values(found.symbols)).grams(found.rule.gram)
    places = np.flatnonzero(grams == anchor[: len(grams)])
    distance = places[np.searchsorted(places, start)] - start
    side = min(HEAD, found.rule.window)
    eight = np.ndarray(len(found.symbols) + 1, "<u8", np.concatenate([found.symbols, np.zeros(HEAD, np.uint8)]), strides=(1,))
    ends = [eight[at] << np.uint64(8 * (HEAD - side)) for at in (start, start + found.rule.window - side)]
    return mixed(mixed(mixed(np.repeat(found.anchor, found.count) + distance.astype(np.uint64)) + ends[0]) + ends[1])


def windows_of_earlier_documents(found: PassageSet) -> np.ndarray:
    """For each window, whether it also starts in a document with a smaller doc_id."""
    start = spans(found.offsets[:-1], found.count)
    doc_id = np.repeat(found.doc_id, found.count)
    window = found.rule.window
    group = classes(found, start)
    suffixes = SuffixOrder(found.symbols, start, window)
    order = suffixes.sorted(group)
    a, b = start[order[:-1]], start[order[1:]]
    equal = (suffixes.agreement(a, b) == window) & (group[order[1:]] == group[order[:-1]])
    for at in range(window):
        equal &= found.symbols[a + at] == found.symbols[b + at]
    alike = np.concatenate([[0], np.cumsum(~equal)])
    first = np.full(alike[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, alike, doc_id[order])
    seen = np.empty(len(start), bool)
    seen[order] = doc_id[order] > first[alike]
    return seen


def text_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])


def cut_bytes(text: bytes, gone: np.ndarray) -> tuple[bytes, int]:
    return np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text, len(text)


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove each byte that lies in a ``window``-byte string found in a document with a smaller doc_id.

    Strings are judged on the input, not on what is left, and never cross documents.
    Returns all rows and columns with ``text`` as the remaining bytes, and adds
    ``n_symbols`` (bytes) and ``removed`` (runs of bytes).  Null and empty texts come out
    empty.  Rows without a doc_id come after all others; rows that share a doc_id never
    cut each other.
    """
    return cut_repeats(docs, Repeats(window, min(20, window), False, text_bytes, np.uint8), windows_of_earlier_documents, cut_bytes, "binary")


def repeated_byte_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of the kept bytes for every document, at 50-byte windows."""
    cut = remove_repeated_bytes(read_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_symbols").alias("n_bytes"), removed_symbols().alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))
