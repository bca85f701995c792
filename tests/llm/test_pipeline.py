"""Every stage of the corpus pipeline on a small invented corpus, and the whole of it."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RANDOM = random.Random(5)


def sentence(words: int) -> str:
    return " ".join("".join(RANDOM.choice(["ba", "do", "ki", "lu", "me", "no", "ra", "su"]) for _ in range(3)) for _ in range(words))


ITEM, SHARED, COPIED = sentence(30), sentence(12), sentence(80)
# Made-up insult for the test: "snerkle" marks the toxic documents.
TEXTS = {
    1: COPIED,
    2: COPIED,
    3: f"{sentence(40)} {SHARED} {sentence(9)}",
    4: f"{sentence(40)} {SHARED} {sentence(9)}",
    5: f"{sentence(50)} {ITEM} {sentence(5)}",
    6: f"You are a snerkle. {sentence(20)}. You snerkle!",
    7: "tiny answer",
    8: None,
    9: "",
}
LEARNED = {100 + i: (f"{sentence(25)}. You are a snerkle. You snerkle!" if i < 60 else sentence(30)) for i in range(240)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, "en", "web", len(text or "")) for i, text in (TEXTS | LEARNED).items()]
    spark.createDataFrame([*rows, (None, "a text without an id", None, None, None)], SCHEMA).write.parquet(str(root / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 160)) for i in LEARNED], "doc_id long, toxic int").write.parquet(str(root / "labels.parquet"))
    spark.createDataFrame([(1, ITEM), (2, "answer"), (3, None)], "item_id long, text string").write.parquet(str(root / "benchmark.parquet"))
    return str(root)


def documents(spark, ids):
    return spark.createDataFrame([(i, TEXTS[i], "en", "web", len(TEXTS[i] or "")) for i in ids], SCHEMA)


def test_toxic_documents_go(spark, folder):
    kept = pipeline.without_toxic(spark, pipeline.read_documents(spark, folder), folder)
    ids = {r.doc_id for r in kept.collect()}
    assert set(TEXTS) - ids == {6} and None in ids
    assert not ids & set(range(100, 160)) and ids >= set(range(160, 340))


def test_one_of_each_group_of_copies_stays(spark, folder):
    assert {r.doc_id for r in pipeline.without_near_copies(spark, documents(spark, [1, 2, 3, 4, 7, 8, 9]), folder).collect()} == {1, 3, 4, 7, 8}


def test_repeated_strings_are_cut_out_of_later_documents(spark, folder):
    kept = {r.doc_id: r for r in pipeline.without_repeated_strings(spark, documents(spark, [1, 2, 3, 4, 8, 9]), folder).collect()}
    assert set(kept) == {1, 3, 4, 8, 9}
    assert kept[3].text == TEXTS[3] and kept[4].text == TEXTS[4].replace(f" {SHARED} ", "") and kept[4].n_chars == len(kept[4].text)


def test_leaked_items_go_but_not_for_a_single_word(spark, folder):
    assert {r.doc_id for r in pipeline.without_leaks(spark, documents(spark, [1, 5, 7, 8, 9]), folder).collect()} == {1, 7, 8, 9}


def test_encoding_gives_the_text_back(spark, folder):
    coded = {r.doc_id: r for r in pipeline.encoded(spark, documents(spark, [1, 7, 8, 9]), folder).collect()}
    assert set(coded) == {1, 7, 8, 9} and all(r.round_trip and r.n_tokens == len(r.ids) for r in coded.values())


def test_stages_pass_on_an_empty_table(spark, folder):
    for name, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, [1]).limit(0), folder).count() == 0, name


def test_the_whole_pipeline(spark, folder):
    ids = {r.doc_id for r in pipeline.run(spark, folder).collect()}
    assert ids & (set(TEXTS) | {None}) == {None, 1, 3, 4, 7, 8}
