"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from growthlens.llm import chat, contamination, language, licenses, minhash, packing, quality, tokenfiles, vectors
from growthlens.session import scratch_dir

SCHEMA = "doc_id long, text string, lang string, source string, id string, n_words int"
ENGLISH, GERMAN = "the cat and the dog were there with them on that other day", "der hund und die katze waren mit ihnen an dem anderen tag dort"


def _texts(seed: int, words: str, n: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(words.split(), k=rng.randrange(20, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in two languages, edited copies, and NULL, empty, letterless, one-word and very long ones."""
    rng, rows = random.Random(5), []
    for lang, words in (("en", ENGLISH), ("de", GERMAN)):
        rows += [(t, lang) for t in _texts(len(lang + words), words, 30)]
    base = [f"w{i}" for i in range(90)]
    for edits in [0, 0, 1, 1, 2, 2, 3, 4, 6, 9] * 3:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(90)] = f"x{rng.randrange(40)}"
        rows.append((" ".join(copy), "en"))
    rows += [(None, "en"), ("", None), ("12 34 !", "de"), ("word", "en"), ("word", None), ("Ünï  \n日本 text", None), ("long text here " * 40_000, "en")]
    return spark.createDataFrame([(i * 3, t, g, "s", "clash", 1) for i, (t, g) in enumerate(rows)], SCHEMA)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _components(sets: dict, linked) -> dict:
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and linked(sets[a], sets[b]):
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_brute_force(docs):
    sets = {r.doc_id: _shingles(r.text) for r in docs.collect()}
    want = _components(sets, lambda a, b: bool(a) and 100 * len(a & b) >= 75 * len(a | b))
    got = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)
    kept = minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_vectors_link_exactly(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    rows = [(int(i), [float(x) for x in np.float32(centres[i % 6] + rng.normal(size=12) * 0.28)]) for i in range(90)]
    rows += [(200 + i, [1.0] * 12) for i in range(40)] + [(300, None), (301, [0.0] * 12), (302, [float("nan")] * 12), (303, [None] * 12)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 300}
    near = {i: {j for j in units if j != i and units[i] @ units[j] >= 0.9} for i in units}
    label = _components({i: i for i in units}, lambda a, b: b in near[a])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {i: (len(near.get(i, ())), label.get(i, i)) for i, _ in rows}
    assert vectors.near_duplicate_vectors(table.where("vec_id > 299")).agg(F.sum("n_links")).first()[0] == 0


def test_comparing_vectors_copies_none_of_them(spark, monkeypatch):
    plans, write = {}, vectors.written

    def watched(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(vectors, "written", watched)
    monkeypatch.setattr(vectors, "TILE_ROWS", 16)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=12)]) for i in range(100)]
    assert vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 100
    assert "CartesianProduct" in plans["links"] and "Exchange hashpartitioning" not in plans["links"]


def test_languages_are_told_apart_and_odd_texts_rejected(docs, spark):
    model = language.fit_languages(docs.where("doc_id % 2 = 0 and doc_id < 180"))
    got = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    for r in docs.collect():
        own = got[r.doc_id]
        if not re.search(r"[^\W\d_]", r.text or ""):
            assert (own.lang_pred, own.score, own.rejected) == ("und", 0.0, True)
        elif r.doc_id < 180:
            assert own.lang_pred == r.lang and 0 < own.score <= 1 and not own.rejected
    assert {r.lang_pred for r in language.identify_language(docs, language.fit_languages(docs.limit(0))).collect()} == {"und"}
    assert language.keep_identified(docs.limit(0), model).count() == 0


def test_a_related_language_is_rejected(docs, spark):
    model = language.fit_languages(docs.where("doc_id < 180"))
    dutch = _texts(3, "de hond en de kat waren daar met hen op die andere dag", 20)
    foreign = [" ".join(dutch[k::5]) for k in range(5)]
    table = spark.createDataFrame(list(enumerate([*foreign, *_texts(4, ENGLISH, 20), *_texts(4, GERMAN, 20)])), "doc_id long, text string")
    assert all(r.rejected == (r.doc_id < 5) for r in language.identify_language(table, model).collect())


def test_quality_keeps_prose_and_drops_junk(spark):
    rows = [(i, t, "en", "s", "x", 1) for i, t in enumerate(_texts(1, ENGLISH, 150) + [t.upper().replace(" ", "!! ") for t in _texts(2, ENGLISH, 150)])]
    table = spark.createDataFrame([*rows, (900, None, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)], "doc_id long, good int")
    model = quality.fit_quality(table, labels)
    wrong = [r for r in quality.score_quality(table, model).where("doc_id % 2 = 1").collect() if r.kept != (r.doc_id < 150)]
    assert len(wrong) <= 3
    assert quality.keep_good(table, model).columns == table.columns
    assert quality.fit_quality(table, labels.where("good = 1")) is None and quality.keep_good(table, None).count() == 301


def test_repeats_late_in_a_long_text_count():
    start = " ".join(f"w{i}" for i in range(1_000))
    fresh, looping = start + " " + " ".join(f"v{i}" for i in range(1_000)), start + " one two three four" * 250
    shapes = np.concatenate([shapes for shapes, _, _ in quality.text_features(pa.array([start, fresh, looping]))])
    assert shapes[:, -2] == pytest.approx([1, 1, 1_004 / 2_000])


@pytest.mark.parametrize("block_bytes", [1 << 20, 10])
def test_contamination_marks_words_and_cuts_them(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    passage = " ".join(f"q{i}" for i in range(15))
    items = [("a", passage), ("b", "Short item"), ("c", None), ("d", "..."), (None, "no id here")]
    rows = [(1, f"é So, {passage.upper()}! end"), (2, "a short, ITEM; " + "x " * 60), (3, None), (4, passage[:-4]), (5, "no id here"), (5, "")]
    table, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    found = contamination.find_contamination(table, benchmark)
    got = sorted((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in found.collect())
    assert got == [(1, 18, 15, ("a",), True), (2, 63, 2, ("b",), False), (3, 0, 0, (), False), (4, 14, 14, ("a",), True), (5, 0, 0, (), False), (5, 3, 3, (), True)]
    clashing = table.withColumns({"spans": F.lit(1), "n_hit": F.lit(2)})
    cut = contamination.cut_contaminated(clashing, benchmark)
    assert cut.columns == clashing.columns
    assert sorted((r.doc_id, r.text or "") for r in cut.collect()) == [(1, "é So, ! end"), (2, "a ; " + "x " * 60), (3, ""), (4, ""), (5, ""), (5, "")]
    assert contamination.drop_contaminated(table, benchmark).count() == 3


def test_licenses_exact_and_misspelt(spark):
    rows = [(1, "x, CC-BY and all rights\nreserved"), (2, "Relased under the Apach License, version 2"), (3, None), (4, "rights reserved all"), (5, "GNU General Public License")]
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (7, 2, 1, 4, "cc-by,reserved")
    assert (got[2].base_labels, got[2].labels) == ("", "apache-2.0") and 0.9 < got[2].score < 1
    assert (got[3].n_words, got[3].first_word, got[3].labels, got[3].score) == (0, None, "", 0.0)
    assert got[4].n_base == 0 and got[5].base_labels == "gpl"


def test_packing_is_gapless_and_dense(docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(packing.token_pieces(docs, tokenizer, end_id=1, capacity=256).drop("ids"), 256).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.select("doc_id").collect()}
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in packed) / 256) + 1


def test_token_files_give_back_every_token(docs, spark):
    tokenizer, folder = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), scratch_dir(spark, "tokens")
    tokenfiles.write_token_files(docs, folder, tokenizer, end_id=2)
    own, start = tokenfiles.encoder(tokenizer).tokenizer, 0
    got = tokenfiles.read_token_files(spark, folder).orderBy("doc_id").collect()
    for r, d in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        ids = [*own.encode(d.text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (d.doc_id, start, ids)
        start += len(ids)


def test_chat_logs_fold_and_round_trip(spark):
    log = [(1, 0, 0, "delta", "assistant", "Hel"), (1, 0, 1, "delta", "assistant", r"lo <|end|> <\|x"), (1, 1, 0, "message", "user", "a"), (1, 1, 5, "edit", "user", "b<|text|>")]
    log += [(1, 2, 0, "delta", "assistant", "no"), (1, 2, 1, "regenerate", "assistant", None), (1, 2, 2, "delta", "assistant", "yes"), (2, None, None, None, None, None)]
    messages = chat.fold_events(spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string"))
    out = chat.format_conversations(messages)
    rows = out.select("conv_id", chat.parse_formatted(F.col("formatted")).alias("turns"), chat.learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learnt) for r in rows.collect()}
    assert got == {1: ([("assistant", r"Hello <|end|> <\|x"), ("user", "b<|text|>"), ("assistant", "yes")], r"Hello <|end|> <\|xyes"), 2: ([("", "")], "")}


def test_columns_named_like_working_ones_do_not_clash(spark):
    texts = _texts(3, ENGLISH, 40) + ["!!! $$$ ### 11 22 |||" * 5] * 40
    rows = spark.createDataFrame([(i, t, "en", "s", 7, 8) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, good int, _gone int")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, good int")
    assert quality.fit_quality(rows, labels) is not None
    kept = minhash.drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.where("doc_id >= 40").collect()} == {40}


def test_windows_that_several_items_share_name_them_all():
    words = [f"w{i}" for i in range(20)]
    sets = contamination.window_sets([("a", " ".join(words)), ("b", " ".join(words[3:])), (None, " ".join(words[:13]))])
    (found,) = contamination._scan(pa.array([" ".join(words[:13]), " ".join(words[4:]), " ".join(words[:12])]), sets)
    assert found.items == [["a"], ["a", "b"], []] and found.n_hit.tolist() == [13, 16, 0]


def test_one_row_of_a_repeated_id_stays_and_rows_without_id_are_kept(spark):
    texts = _texts(8, ENGLISH + " " + GERMAN, 3)
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (2, texts[0]), (3, texts[2]), (None, texts[2]), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = minhash.drop_near_duplicates(table).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 1, 3]
    assert all(r.kept and r.component_id is None for r in minhash.near_duplicates(table).where("doc_id is null").collect())


def test_every_unlabelled_page_teaches_whatever_the_number_of_files(spark):
    """Unlabelled pages move the weights, and the split into tasks changes nothing."""
    good, bad = _texts(1, ENGLISH, 200), [t.upper().replace(" ", "!! ") for t in _texts(2, ENGLISH, 200)]
    rows = [(i, t, "en", "clean" if i < 200 else "junk") for i, t in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 400, 2)] * 2, "doc_id long, good int")
    scores = [{r.doc_id: r.score for r in quality.score_quality(table, quality.fit_quality(table.repartition(n), labels)).collect()} for n in (1, 7)]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)
    assert all((s >= 0.5) == (i < 200) for i, s in scores[0].items())
    nothing_else = quality.fit_quality(table.where("doc_id % 2 = 0"), labels)
    assert nothing_else is not None and nothing_else.text.weights != pytest.approx(quality.fit_quality(table, labels).text.weights)


def test_token_files_hold_documents_without_an_id(spark):
    tokenizer, folder = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), scratch_dir(spark, "tokens")
    tokenfiles.write_token_files(spark.createDataFrame([(None, "a"), (-5, None), (7, "b"), (7, "b")], "doc_id long, text string"), folder, tokenizer, end_id=2)
    got = tokenfiles.read_token_files(spark, folder).orderBy("start").collect()
    assert [(r.doc_id, r.start, len(r.ids) // 4) for r in got] == [(None, 0, 2), (-5, 2, 1), (7, 3, 2), (7, 5, 2)]
