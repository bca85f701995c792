"""Cut out runs of words that occurred earlier, found with suffix automata.

The reference of a document is everything before it.  It is held in shards, and each
shard as a suffix automaton over words.  A document's words are streamed through the
automaton of their shard: the longest suffix that the automaton already knew is the
matching statistic, and where it reaches the threshold, a window occurred earlier.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigscope.llm.batches import read_documents
from trigscope.llm.passages import PassageSet, Repeats, cut_repeats, removed_symbols
from trigscope.llm.rolling import BYTE_VALUES, PrefixHash, mixed

WINDOW_WORDS = 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


class SuffixAutomaton:
    """All substrings of the words added so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.last = 0

    def add(self, word: int) -> int:
        """Add a word; returns how many of the latest words had occurred together earlier."""
        nexts, link, length = self.next, self.link, self.length
        new = len(nexts)
        nexts.append({})
        length.append(length[self.last] + 1)
        at = self.last
        while at >= 0 and word not in nexts[at]:
            nexts[at][word] = new
            at = link[at]
        if at < 0:
            link.append(0)
        else:
            old = nexts[at][word]
            if length[old] == length[at] + 1:
                link.append(old)
            else:
                twin = len(nexts)
                link.append(twin)
                nexts.append(nexts[old].copy())
                link.append(link[old])
                length.append(length[at] + 1)
                link[old] = twin
                while at >= 0 and nexts[at].get(word) == old:
                    nexts[at][word] = twin
                    at = link[at]
        self.last = new
        return length[link[new]]


def known_windows(found: PassageSet) -> np.ndarray:
    """Stream passages, in order of appearance, through their shard's automaton."""
    automaton = SuffixAutomaton()
    _, words = np.unique(found.symbols, return_inverse=True)
    words, ends = words.tolist(), found.offsets.tolist()
    seen = []
    for number, (start, end) in enumerate(zip(ends, ends[1:])):
        automaton.add(-1 - number)  # a word of its own, so that no match runs over it
        known = [automaton.add(word) for word in words[start:end]]
        seen.extend(known[found.rule.window - 1 :])
    return np.array(seen) >= found.rule.window


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (split at ASCII white space), and where each text's words begin."""
    octets = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    gap = SPACE[octets]
    start = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    end = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    texts_at = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    return mixed(PrefixHash(BYTE_VALUES[octets]).ranges(start, end)), np.searchsorted(start, texts_at + 1)


def cut_words(text: bytes, gone: np.ndarray) -> tuple[bytes, int]:
    return b" ".join(compress(text.split(), ~gone)), len(gone)


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word that lies in ``window`` consecutive words found earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier start in the same document; windows are
    judged on the input, not on what is left.  Returns all rows and columns with ``text``
    cut down to the kept words, joined by one space, and adds ``n_symbols`` (words) and
    ``removed`` (runs of words).  Null and empty texts come out empty.  Rows without a
    doc_id come after all others; rows that share a doc_id count as one document.
    """
    return cut_repeats(docs, Repeats(window, min(6, window), True, word_hashes, np.uint64), known_windows, cut_words, "string")


def repeated_word_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of the kept words for every document, at 20-word windows."""
    cut = remove_repeated_words(read_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_symbols").alias("n_words"), removed_symbols().alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
