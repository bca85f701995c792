"""Repeated lines against a brute-force count on small invented documents."""

import re

import numpy as np

from trigscope.llm import line_dedup

LINE = "Made up for the test: a footer"
SCHEMA = "doc_id long, text string, n_lines string, block string"


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def invented() -> list[tuple[int | None, str | None]]:
    """Made up for the tests: shared, short, long and odd lines; repeated rows and rows without an id."""
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, "\n\n"), (4, LINE), (5, f"own\n  {LINE.upper()}\t\r\n{LINE}\nend"), (6, LINE + "\n" + LINE)]
    rows += [(i, f"short\n{'ä' * 19}\n{'ä' * 20}\n{i}") for i in range(10, 14)]
    rows += [(i, "held by two documents only") for i in (20, 21)]
    rows += [(30, "one row twice, one id twice"), (30, "one row twice, one id twice"), (31, "one row twice, one id twice")]
    rows += [(i, "x" * 100_000 + f"\n\x00\x0b a line with odd signs \x0c{'🙂' * (i % 2)}") for i in range(40, 46)]
    return rows + [(None, "lines of rows without an id"), (None, "lines of rows without an id"), (7, "lines of rows without an id"), (8, "Lines of rows without an id ")]


def expected(rows, min_chars: int, min_documents: int) -> list[tuple]:
    last = 1 << 62
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    held: dict[str, set] = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(last if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stays = lambda k: len(k) < min_chars or len(held[k]) < min_documents or max(held[k]) == (last if doc_id is None else doc_id)
        kept = [line for line in lines if stays(key(line))]
        out.append((doc_id or -1, "\n".join(kept), len(lines), len(lines) - len(kept), "taken"))
    return sorted(out)


def result(spark, rows, **options) -> list[tuple]:
    docs = spark.createDataFrame([(i, text, "taken", "taken") for i, text in rows], SCHEMA).repartition(4)
    kept = line_dedup.drop_repeated_lines(docs, **options)
    assert kept.columns == ["doc_id", "text", "block", "n_lines", "n_dropped"]
    return sorted((r.doc_id or -1, r.text, r.n_lines, r.n_dropped, r.block) for r in kept.collect())


def test_repeated_lines_match_brute_force(spark):
    assert result(spark, invented()) == expected(invented(), 20, 3)
    assert result(spark, invented(), min_chars=1, min_documents=2) == expected(invented(), 1, 2)


def test_filters_of_many_shards_give_the_same_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_BYTES", 1000)
    assert result(spark, invented()) == expected(invented(), 20, 3)


def test_no_documents_give_no_rows(spark):
    assert result(spark, []) == []


def test_the_filter_forgets_nothing_and_knows_few_others():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 60_000, dtype=np.uint64)
    known = line_dedup.BloomFilter(30_000)
    known.add(hashes[:30_000])
    assert known.knows(hashes[:30_000]).all()
    assert known.knows(hashes[30_000:]).mean() < 0.01
