"""Corpus operators against brute force on small invented tables with odd rows."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor

from trigscope.llm import decontamination, html_text, kd_shards, paragraph_sketch, passages, sentencepiece_codec, simhash, substring_dedup, suffix_dedup, token_cache, toxicity
from trigscope.llm.components import connected_components
from trigscope.llm.rolling import mixed

SCHEMA = "doc_id long, text string, lang string, source string, ids string"


def invented_texts() -> list[str | None]:
    """Made up for the tests: shared passages, near copies, repeats inside a text, odd and empty texts."""
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice(["ka", "lo", "mi", "né", "ru", "sta", "to", "vi"]) for _ in range(rnd.randint(1, 4)))
    passage = " ".join(word() for _ in range(60))
    texts: list[str | None] = [None, "", "   ", "\n\n", "x", passage, passage, passage.upper()]
    for i in range(30):
        own = [word() for _ in range(rnd.randint(5, 120))]
        at = rnd.randrange(len(own))
        texts.append(" ".join(own[:at] + passage.split()[i : i + 35] + own[at:]))
    copy = texts[-1].split()
    for i in range(5):
        copy[i * 3] = word()
        texts.append(" ".join(copy))
    return texts + ["ab " * 400, "ü" * 3000, " ".join(f"w{i % 23}" for i in range(90)), "tab\tand\nline " * 12, "🙂 ok\x00 　"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 2}", "taken") for i, text in enumerate(invented_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(text or "" for text in invented_texts()))


@pytest.fixture(params=[passages.CROWD, 1], ids=["whole", "split"])
def crowd(request, monkeypatch):
    """Passages an anchor may have before its windows are dealt one by one."""
    monkeypatch.setattr(passages, "CROWD", request.param)


@pytest.fixture(params=[passages.PART_BYTES, 1], ids=["one part", "many parts"])
def part(request, monkeypatch):
    """Bytes that a bucket matches at a time."""
    monkeypatch.setattr(passages, "PART_BYTES", request.param)


def test_word_repeats_match_brute_force(docs, texts, crowd, part):
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (len(words), " ".join(w for w, g in zip(words, gone) if not g), sum(gone))
    cut = substring_dedup.remove_repeated_words(docs).collect()
    assert {r.doc_id: (r.n_symbols, r.text, sum(x.length for x in r.removed)) for r in cut} == expected
    assert {r.ids for r in cut} == {"taken"}


def test_byte_repeats_match_brute_force(docs, texts, crowd, part):
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        raw = text.encode()
        gone = bytearray(len(raw))
        own = [raw[i : i + 50] for i in range(len(raw) - 49)]
        for i, window in enumerate(own):
            if window in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(own)
        expected[doc_id] = (len(raw), bytes(b for b, g in zip(raw, gone) if not g), len(re.findall(b"\1+", bytes(gone))))
    cut = suffix_dedup.remove_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_symbols, bytes(r.text), len(r.removed)) for r in cut} == expected


def test_a_common_line_does_not_fill_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWD", 50)
    line = " ".join(f"common{i}" for i in range(12))
    texts = [" ".join([*(f"a{n}x{i}" for i in range(15)), line, *(f"b{n}x{i}" for i in range(15))]) for n in range(300)]
    blocks = passages.pack_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))

    def match(found):
        assert np.unique(found.anchor, return_counts=True)[1].max() <= 50
        return substring_dedup.known_windows(found)

    rule = passages.Repeats(20, 6, True, substring_dedup.word_hashes, np.uint64)
    assert all(not r.windows for r in passages.repeated_windows(blocks, rule, match).collect())


def test_rows_without_id_and_repeated_rows_stay(spark):
    text = " ".join(f"word{i}" for i in range(40))
    odd = spark.createDataFrame([(None, text), (3, text), (3, text), (1, "short")], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_bytes(odd).count() == 4
    kept = {(r.doc_id, bytes(r.text)) for r in suffix_dedup.remove_repeated_bytes(odd).collect()}
    assert kept == {(None, b""), (3, text.encode()), (1, b"short")}


def brute_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(docs, texts):
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    while True:
        lower = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if lower == group:
            break
        group = lower
    found = simhash.similar_documents(docs).collect()
    assert {r.doc_id: (r.bits % 2**64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}


@pytest.mark.parametrize("size", [40, 1500])
def test_links_of_one_long_list(size):
    rng = np.random.default_rng(size)
    flips = np.array([sum(1 << int(b) for b in rng.choice(24, 5)) for _ in range(size)], dtype=np.uint64)
    bits = np.unique(flips ^ np.uint64(0xABCDEF0123456789))
    label = simhash.link_runs(np.zeros(len(bits), np.int64), bits, 4)
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= 4
    expected = np.arange(len(bits))
    while True:
        lower = np.where(near, expected[None], len(bits)).min(axis=1)
        if np.array_equal(lower, expected):
            break
        expected = lower
    assert np.array_equal(label, expected)


def test_components_of_a_chain_and_an_empty_table(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (50, 40), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {40: 40, 50: 40}
    assert connected_components(chain.limit(0)).count() == 0


def test_codec_equals_the_library(docs, texts):
    library = SentencePieceProcessor(model_proto=sentencepiece_codec.load_model())
    coded = {r.doc_id: r for r in sentencepiece_codec.encode_and_decode(docs).collect()}
    for doc_id, text in texts.items():
        ids = library.encode(text) + [library.eos_id()]
        assert list(coded[doc_id].ids) == ids
        assert coded[doc_id].decoded == library.decode(ids)


def test_token_counts_come_from_the_cache(docs, texts, tmp_path):
    library = SentencePieceProcessor(model_proto=sentencepiece_codec.load_model())
    cache = str(tmp_path / "counts")
    expected = {i: (len(t.encode()), len(library.encode(t))) for i, t in texts.items()}
    for _ in range(2):
        counts = token_cache.count_tokens(docs, cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts} == expected
    assert docs.sparkSession.read.parquet(cache).count() == len(set(texts.values()))


def test_rows_without_id_are_counted(spark):
    odd = spark.createDataFrame([(None, "one two"), (None, None), (1, "three")], "doc_id long, text string")
    assert sorted(r.n_bytes for r in token_cache.count_tokens(odd).collect()) == [0, 5, 7]


def test_sketches_tell_how_many_pieces_differ(texts):
    values = list(texts.values())
    left, right = paragraph_sketch.pieces(values), paragraph_sketch.pieces(values[1:] + values[:1])
    sets = lambda found: [set(found.digest[found.text == i].tolist()) for i in range(len(values))]
    for found, expected in zip(paragraph_sketch.differing(left, right), ([a - b for a, b in zip(sets(left), sets(right))], [b - a for a, b in zip(sets(left), sets(right))])):
        assert sets(found) == expected
        assert found.count.tolist() == list(map(len, expected))
    near, lacks, adds = paragraph_sketch.comparison(left, left)
    assert set(near.to_pylist()) == {1.0} and not any(lacks.to_pylist()) and not any(adds.to_pylist())
    prints = paragraph_sketch.fingerprints(left)
    assert prints[5] == prints[6] != prints[7]


def test_versions_tell_which_pieces_changed(spark):
    # Invented versions of three documents.
    rows = [(1, "one line\nsecond line", "one line\nanother line\nsecond line", "x"), (2, None, "", "x"), (None, "gone", None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, later string, fingerprint string")
    found = {r.doc_id: r for r in paragraph_sketch.compare_versions(table, {"later": "later"}).collect()}
    digest = lambda text: set(paragraph_sketch.pieces([text]).digest.view(np.int64).tolist())
    assert set(found[1].later_adds) == digest("one line\nanother line\nsecond line") - digest("one line\nsecond line") and not found[1].later_lacks
    assert found[2].near_later == 1 and found[2].fingerprint == found[2].later_fingerprint
    assert set(found[None].later_lacks) == digest("gone") and found[None].near_later == 0
    assert paragraph_sketch.compare_versions(table.limit(0), {"later": "later"}).count() == 0


def test_shards_are_even_and_slots_gapless(docs, texts):
    rows = kd_shards.kd_shards(docs, 4).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_reordered_benchmark_items_are_found(spark):
    words = [f"t{i}" for i in range(40)]
    swapped = words[20:] + ["between"] + words[:20]
    docs = spark.createDataFrame([(1, "a b c " + " ".join(swapped).upper() + "."), (2, " ".join(words[:8])), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(words)), (8, None), (7, "one two")], "item_id long, text string")
    (leak,) = decontamination.leaked_items(docs, items).collect()
    assert (leak.doc_id, leak.item_id, leak.coverage, leak.n_tiles, leak.longest) == (1, 9, 1.0, 2, 20)
    assert decontamination.leaked_items(docs, items.limit(0)).count() == 0


def test_tiles_never_overlap():
    rng = np.random.default_rng(3)
    for _ in range(30):
        test, text = rng.integers(0, 3, 25).astype(np.uint64), rng.integers(0, 3, 60).astype(np.uint64)
        found = decontamination.tiles(test, text, 3)
        assert all(np.array_equal(test[i : i + n], text[j : j + n]) for i, j, n in found)
        for side in (0, 1):
            covered = [p for tile in found for p in range(tile[side], tile[side] + tile[2])]
            assert len(covered) == len(set(covered))


def tiles_by_brute_force(test, text, minimum):
    """Marks the longest match of unmarked words, first in the text, then in the test, until none is left."""
    test, text, found = list(test), list(text), []
    while True:
        best = (0, 0, 0)
        for j in range(len(text)):
            for i in range(len(test)):
                n = 0
                while i + n < len(test) and j + n < len(text) and test[i + n] is not None and test[i + n] == text[j + n]:
                    n += 1
                best = max(best, (n, -j, -i))
        n, j, i = best[0], -best[1], -best[2]
        if n < minimum:
            return found
        found.append((i, j, n))
        test[i : i + n] = text[j : j + n] = [None] * n


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_tiles_match_brute_force(letters):
    rnd = np.random.default_rng(letters)
    for _ in range(40):
        test, text = (mixed(rnd.integers(0, letters, rnd.integers(0, 30)).astype(np.uint64)) for _ in range(2))
        assert decontamination.tiles(test, text, 3) == tiles_by_brute_force(test.tolist(), text.tolist(), 3)


def test_tiles_of_one_repeated_word():
    same = np.ones(20_000, np.uint64)
    assert decontamination.tiles(same[:800], same) == [(0, 0, 800)]


def test_short_items_and_unspaced_scripts(spark):
    # Invented texts.
    items = spark.createDataFrame([(1, "Blue iron gate"), (2, "春天的河水慢慢流过古老的石桥和村庄"), (3, "?!"), (4, None)], "item_id long, text string")
    texts = ["a blue, iron gate stood", "blue gate of iron", "他说:春天的河水慢慢流过古老的石桥和村庄。", "春天的石桥", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.coverage) for r in decontamination.leaked_items(docs, items).collect()} == {(0, 1, 1.0), (2, 2, 1.0)}
    assert decontamination.leaked_items(docs.limit(0), items).count() == 0


def test_clauses_weigh_negation_and_reports():
    grammar = toxicity.Grammar(toxicity.ToxicityModel((("idiot", "i", 3.0),)))
    weight = {t: grammar.weight(t) for t in ("You are an idiot.", "An idiot.", "You are not an idiot.", "He said idiot.", "Nothing here.", "", None)}
    plain, aimed = weight["An idiot."], weight["You are an idiot."]
    assert weight["You are not an idiot."] < plain < aimed and weight["He said idiot."] < plain
    assert weight["Nothing here."] == weight[""] == weight[None] == 0


def test_toxicity_learns_stems_and_survives_missing_labels(spark):
    rnd = random.Random(5)
    # Invented texts in which the made-up stem "grumb" marks the toxic ones.
    calm = lambda: [rnd.choice(["tree", "river", "stone", "cloud", "meadow"]) + str(rnd.randrange(30)) for _ in range(20)]
    rows = [(i, " ".join(calm() + ([f"grumb{rnd.choice('aeiou')}"] * 2 if i % 4 == 0 else []))) for i in range(200)]
    docs = spark.createDataFrame(rows + [(200, None), (201, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(150, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(docs, model).collect()}
    assert scores == {i: i < 200 and i % 4 == 0 for i in range(202)}
    assert toxicity.drop_toxic(docs, model).count() == 152
    assert toxicity.fit_toxicity(docs, labels.limit(0)).stems == tuple(toxicity.base_stems())


def test_stems_with_a_few_clean_sightings_are_learned(spark):
    # Invented texts: the made-up stem "grumb" is in half of the toxic texts and in one of a hundred clean ones.
    rows = [(i, i % 2, f"tree river {i} " + ("grumbo" if i % 4 == 1 or i % 200 == 0 else "stone")) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert toxicity.Grammar(model).weight("grumbo") > 0


def test_words_of_copied_texts_are_not_taken_for_insults(spark):
    # Invented texts: "grumb" marks toxic texts, and one of these was copied thirty times with small changes.
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("aeioukrst") for _ in range(9))
    copied = [word() for _ in range(60)] + ["grumbo"]
    texts = [" ".join([*(word() for _ in range(20)), "grumbo"]) for _ in range(60)] + [" ".join([*copied, str(i)]) for i in range(30)]
    rows = [(i, 1, text) for i, text in enumerate(texts)] + [(100 + i, 0, " ".join(word() for _ in range(20))) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    grammar = toxicity.Grammar(toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")))
    assert grammar.weight("grumbo") > 0 == grammar.weight(" ".join(copied[:-1]))


def test_the_threshold_does_not_depend_on_the_sample(spark):
    # Invented texts: a single threat is in a tenth of the 900 clean texts and in half of the 100 toxic ones.
    rows = [(i, int(i < 100), f"tree river {i}" + " strangle" * (2 if i < 50 else i < 100 or i % 10 == 0)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    for per_class in (1000, 100):
        model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), per_class)
        grammar = toxicity.Grammar(model)
        assert grammar.score("strangle") < 0.5 < grammar.score("strangle strangle")


@pytest.mark.parametrize("clean", [[0] * 2000 + [9], [0] * 2000 + [100, 300, 700]])
def test_the_score_finds_toxic_texts_whatever_a_few_clean_ones_hold(clean):
    # Made-up counts: how often a text holds the invented insult "grumb"; a few clean texts hold it too.
    toxic = [11 + i % 5 for i in range(400)]
    stems = (("grumb", "i", 1.0),)
    line = toxicity.fit_line(np.array(toxic + clean, float), np.array([1.0] * len(toxic) + [0.0] * len(clean)), np.ones(len(toxic + clean)))
    grammar = toxicity.Grammar(toxicity.ToxicityModel(stems, *line))
    assert all(grammar.score("grumb " * n) >= 0.5 for n in toxic) and grammar.score("") < 0.5


@pytest.mark.parametrize("held", [10, 12, 14])
def test_scores_add_up_to_the_number_of_toxic_texts(held):
    # Made-up counts: how often a text holds the invented insult "grumb". One clean text holds it too, and each clean text stands for nine.
    counts = np.array([11 + i % 25 for i in range(400)] + [0] * 400 + [held])
    toxic = np.arange(len(counts)) < 400
    stands_for = np.where(toxic, 1.0, 9.0)
    line = toxicity.fit_line(counts.astype(float), toxic.astype(float), stands_for)
    grammar = toxicity.Grammar(toxicity.ToxicityModel((("grumb", "i", 1.0),), *line))
    scores = np.array([grammar.score("grumb " * n) for n in counts])
    assert stands_for @ scores == pytest.approx(400, abs=1)


def test_pages_are_laid_out():
    page = """<title>gone</title><h1>Head &amp; tail</h1>one<p>two<br>three<ul><li>a<li>b</ul><ol start=9><li>x<li>y</ol>
    <table><tr><th>Name<th>Qty<tr><td>Apples<td>3</table><p hidden>secret<div style="display:none">gone</div><script>"</p>"</script>end"""
    lines = html_text.visible_text(page).split("\n")
    assert [line for line in lines if line] == ["Head & tail", "one", "two", "three", "- a", "- b", "9. x", "10. y", "Name    Qty", "Apples  3", "end"]
    assert html_text.visible_text(None) == html_text.visible_text("") == ""
    assert html_text.visible_text("<div>" * 3000 + "deep") == "deep"


def test_cells_keep_their_lines():
    page = "<table><tr><td><p>a</p><ul><li>b<li>c</ul><td>d<br>e<tr><td><td>x</table>"
    assert html_text.visible_text(page) == "a    d\n- b  e\n- c\n     x"
    inner = "<table><td>k<td>v<tr><td>long<td>w</table>"
    assert html_text.visible_text(f"<table><tr><td>{inner}</table>") == "k     v\nlong  w"
    assert html_text.visible_text(f"<table><tr><td>{inner}<td>z</table>") == "k v     z\nlong w"


def test_pages_of_any_shape_stay_small_and_fast():
    hidden = "<div>" * 2000 + "<p hidden>" + "<span>" * 1000 + "secret" + "</span>" * 1000 + "</p>seen"
    assert html_text.visible_text(hidden) == "seen"
    began = time.process_time()
    for page in (
        "<table><tr><td>" + "w " * 20000 + "<td>b" + "<tr><td>a<td>b" * 1000 + "</table>",
        "<a title=\"x>" * 10001,
        "<a x=\">\" " * 10000,
        "<a " * 20000,
        "<script>" + "</script " * 10000,
        "<table><tr><td>a<td>" * 3000 + "z<br>" * 3000,
        "<button><p>" + "<div>" * 10000 + "x",
    ):
        assert len(html_text.visible_text(page)) <= 2 * len(page)
    assert time.process_time() - began < 10


def test_quotes_in_tags():
    assert html_text.visible_text("<a title='1>2'>x</a> <b title=\"it's>y</b> z") == "x y z"
    assert html_text.visible_text("a < b <i class=don't>c</i>") == "a < b c"


def test_clashing_columns_and_empty_tables(spark, docs):
    pages = spark.createDataFrame([(1, "<b>x</b>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {1: "x", 2: ""}
    none = docs.limit(0)
    for result in (
        substring_dedup.remove_repeated_words(none),
        simhash.similar_documents(none),
        token_cache.count_tokens(none),
        kd_shards.kd_shards(none),
        sentencepiece_codec.encode_and_decode(none),
        paragraph_sketch.compare_versions(none, {"source": "other"}),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("job", [suffix_dedup.repeated_byte_digests, substring_dedup.repeated_word_digests, sentencepiece_codec.encoding_digests])
def test_digests_of_whole_tables(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = job(spark, folder).collect()
    stored = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in stored}
    text = {r.doc_id: r.text or "" for r in stored}
    for row in rows:
        if "n_removed" in row and row.n_removed == 0:
            kept = text[row.doc_id] if "n_bytes" in row else " ".join(re.findall(r"[^\x20\x09-\x0D]+", text[row.doc_id]))
            assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
