"""Weights and draws against a brute-force version that uses the library's checksum."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from trigscope.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def invented() -> list[str | None]:
    """Made up for the tests: words of all lengths, odd separators, empty and very long texts."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abZ9é漢-'") for _ in range(rnd.randint(1, 40)))
    texts: list[str | None] = [None, "", " \n", "one", "don't A-B", "漢字" * 5000, "y" * 70 + " " + "z" * 64]
    return texts + [" ".join(word() for _ in range(rnd.randint(1, 80))) for _ in range(120)] + ["the same words again " * 6] * 3


def runs(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("step", [importance.STEP_BYTES, 50])
def test_buckets_come_from_the_checksum_of_each_run(monkeypatch, step):
    monkeypatch.setattr(importance, "STEP_BYTES", step)
    found = list(importance.features(pa.array(invented()), 3, 10_000))
    for row, text in enumerate(invented()):
        assert [b for buckets, first in found for b in buckets[first[row] : first[row + 1]].tolist()] == runs(text)[1]


def test_scores_and_draws_match_brute_force(spark):
    texts, target = dict(enumerate(invented())), ["one the same words", "漢字 ab again", None]
    of = {i: runs(t) for i, t in texts.items()}
    s, t = Counter(b for _, found in of.values() for b in found), Counter(b for text in target for b in runs(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    noise = lambda i: math.floor(-1000 * math.log(-math.log((int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32)))
    rows = {i: (len(found), sum(map(gain, found)), sum(map(gain, found)) + noise(i)) for i, (_, found) in of.items()}
    order = sorted((-rows[i][2], i) for i, (words, _) in of.items() if words >= 20)
    rank = {i: place + 1 for place, (_, i) in enumerate(order[: 30 * len(order) // 100])}
    docs = spark.createDataFrame([(i, text, "taken", "taken") for i, text in texts.items()], "doc_id long, text string, score string, part string").repartition(3)
    drawn = importance.draw_like_target(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=30)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in drawn.collect()} == {(i, *rows[i], rank.get(i)) for i in texts}


def test_ties_repeated_rows_and_missing_ids_are_drawn_one_by_one(spark):
    text = "twenty words or more " * 5
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, None)], "doc_id long, text string")
    rows = importance.draw_like_target(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert [r["weight"] for r in rows if r["n_features"] == 0] == [0]


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_like_target(docs, docs).collect() == []
