"""Counting, identifying, scoring, mixing, extracting and encoding texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickflow.llm import language_id
from clickflow.llm.language_id import held_out, identified_languages, slices, text_keys, with_known_language
from clickflow.llm.mixing import fair_queue_mix, mixed_documents, source_targets
from clickflow.llm.page_text import extracted_pages, main_text
from clickflow.llm.pieces import decode_ids, default_model, encode_text, encoding_digests, merger
from clickflow.llm.quality_rules import quality_verdicts
from clickflow.llm.vector_graph import nearest_vectors
from clickflow.llm.weak_labels import BAD, GOOD, label_patterns, text_quality


def test_quality_counts(odd_docs):
    expected = {}
    for r in odd_docs.collect():
        text = r.text or ""
        words = text.encode().split()
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        expected[r.doc_id] = (len(words), sum(len(w.decode()) for w in words), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered))
    found = quality_verdicts(odd_docs).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == expected
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed) for r in found)


def test_adaptive_rules_drop_odd_texts_only(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").where("quality is not null")
    found = quality_verdicts(docs).where("not base_failed").join(labels, "doc_id").select("kept", "quality").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in found]) > 0.98


@pytest.mark.parametrize("size, share", [(299, 0.25), (300, 0.25), (400, 0.6)])
def test_sources_full_of_faults_set_no_standard(spark, size, share):
    # Texts with one symbol for each word are made up for the test.
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(i, clean, "en", "good") for i in range(1500)]
    rows += [(5000 + i, clean.replace(" ", " #") if i < share * size else clean, "en", "bad") for i in range(size)]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {i for i, text, *_ in rows if "#" in text}


def test_each_source_is_judged_by_its_own_spread(spark):
    # Texts of numbered words are made up for the test; the mean word length varies ten times as much in one source.
    def text(mean: float) -> str:
        total = round(60 * mean)
        return " ".join(f"{i:0{total // 60 + (i < total % 60)}}" for i in range(60))

    rng = random.Random(5)
    rows = [(i, text(6 + rng.uniform(-1, 1) * (0.1 if i % 2 else 1.0)), "en", "narrow" if i % 2 else "wide") for i in range(3000)]
    rows += [(5000, text(8.4), "en", "wide"), (5001, text(8.4), "en", "narrow")]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).where("not kept")
    assert [r.doc_id for r in found.collect()] == [5001]


def test_keys_hold_four_letters():
    keys, sizes = text_keys(["aB", "", "b, a"])
    assert sizes.tolist() == [2, 0, 3]
    assert [[k >> s & 0xFFFF for s in (48, 32, 16, 0)] for k in keys.tolist()] == [
        [0, 0, 0, 97], [0, 0, 97, 98], [0, 0, 0, 98], [0, 0, 98, 0], [0, 98, 0, 97]]


def test_long_texts_are_read_in_parts():
    texts = ["", "a" * 5, "b" * 23, "", "c" * 10, "d"]
    runs = list(slices(texts, 10))
    assert max(sum(map(len, run)) for _, run in runs) == 10
    joined = [""] * len(texts)
    for owners, run in runs:
        for i, part in zip(owners, run):
            joined[i] += part
    assert joined == texts


def test_languages_of_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    found = identified_languages(docs).where("held_out").join(docs, "doc_id").select("lang", "lang_pred", "rejected").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97 and np.mean([r.rejected for r in found]) < 0.02


def test_rare_languages_have_their_own_range(spark):
    # Random words of two alphabets are made up for the test; the rare language has far more letters and is harder to predict.
    rng = random.Random(3)

    def text(letters: str) -> str:
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))

    common, rare = "abcdef", "".join(chr(0x4E00 + i) for i in range(300))
    rows = [(i, text(rare if i % 500 == 0 else common), "rare" if i % 500 == 0 else "common") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = identified_languages(docs).join(docs.where("lang = 'rare'"), "doc_id").where(held_out()).collect()
    assert found and all(r.lang_pred == "rare" and not r.rejected for r in found)


def test_rare_sequences_count_when_a_worker_cannot_hold_all(spark, small_dir, odd_docs, monkeypatch):
    columns = ["doc_id", "text", "lang"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select(columns).union(odd_docs.select(columns)).checkpoint()
    held = [sorted(map(str, f(docs).collect())) for f in (identified_languages, with_known_language)]
    monkeypatch.setattr(language_id, "WORKER_GRAMS", 100)
    monkeypatch.setattr(language_id, "BLOCKS_AT_ONCE", 1)
    assert [sorted(map(str, f(docs).collect())) for f in (identified_languages, with_known_language)] == held


def test_few_texts_are_held_at_once():
    rows = pa.RecordBatch.from_pydict({"text": [str(i) for i in range(2500)]})
    parts = list(language_id.few_rows(iter([rows, rows.slice(0, 0), rows.slice(0, 3)])))
    assert [len(p) for p in parts] == [1000, 1000, 500, 3]
    assert [t for p in parts for t in p["text"].to_pylist()] == [str(i) for i in [*range(2500), *range(3)]]
    runs = [run for _, run in slices(["a" * 1000] * 200 + ["b" * 200_000])]
    assert sum(map(len, runs)) == 201 and all(sum(map(len, run)) <= language_id.RUN for run in runs[:-1]) and runs[-1] == ["b" * 200_000]


def test_texts_without_letters_have_no_language(odd_docs, no_docs):
    found = {r.doc_id: r.lang_pred for r in identified_languages(odd_docs).collect()}
    for r in odd_docs.collect():
        assert (found[r.doc_id] == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert {r.lang_pred for r in identified_languages(odd_docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    assert identified_languages(no_docs).collect() == []


def test_agreeing_heuristics_count_as_accurate():
    rng = random.Random(5)
    truth = [rng.random() < 0.7 for _ in range(4000)]
    votes = Counter(tuple(GOOD if t == (rng.random() < a) else BAD for a in (0.95, 0.9, 0.6)) for t in truth)
    good, accuracy = label_patterns(np.array(list(votes)), np.array(list(votes.values()), float))
    assert np.allclose(accuracy, (0.95, 0.9, 0.6), atol=0.05)
    assert dict(zip(votes, good))[GOOD, GOOD, BAD] > 0.9


def test_quality_agrees_with_labels_it_never_saw(spark, medium_dir, odd_docs, no_docs):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    found = text_quality(spark.read.parquet(f"{medium_dir}/documents.parquet")).join(labels, "doc_id").where("quality is not null").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in found]) > 0.95
    assert text_quality(odd_docs).where("score between 0 and 1").count() == odd_docs.count() and text_quality(no_docs).collect() == []


def test_mix_comes_near_its_targets(spark, medium_dir, no_docs):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    mix, again = (fair_queue_mix(docs).toPandas().sort_values("doc_id").reset_index(drop=True) for _ in range(2))
    assert mix.equals(again) and (mix.taken <= 3 * mix["size"]).all()
    mix["source"] = mix.doc_id.map({r.doc_id: r.source for r in docs.select("doc_id", "source").collect()})
    by = mix.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), largest=("size", "max"))
    assert ((by.taken - by.target).abs() <= by.largest + 1).all() and abs(by.target.sum() - mix["size"].sum()) < 1
    assert fair_queue_mix(no_docs).collect() == [] and mixed_documents(no_docs).collect() == []


def test_targets_share_what_small_sources_leave(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90), (None, 0), ("a", 0)], "source string, size bigint")
    found = {r.source: r.target for r in source_targets(sized).collect()}
    assert found == pytest.approx({"a": 30, "b": (1100 - 30) * 2 / 3, "c": 270, None: 0} | {"b": 800})


def test_mixed_documents_keep_their_columns(odd_docs):
    mixed = mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and {r._copy for r in mixed.collect()} == {"kept"}


PAGE = """<html><head><title>No</title><script>if (a < b) "</p>"</script></head><body class="no-sidebar"><header><h2>Site name</h2></header>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies on this site.</div>{}<aside>Also see this.</aside>
<form>Mail: <input></form><section id="comments"><p>First reader comment here.</p></section><footer>&copy; Us</footer></body></html>"""


def test_main_text_leaves_the_rest_of_the_page():
    article = "<article><h1>A title</h1><p>First  part\n&amp; <b>more</b>&lt;<p>Short.<div class=ad>Buy now!</div><ul><li>Item</ul></article>"
    assert main_text(PAGE.format(article)) == "A title\nFirst part & more<\nShort.\nItem"
    long = "word " * 70
    assert main_text(PAGE.format(f"<div><p>{long}</p><p>{long}</p></div>")) == f"{long.strip()}\n{long.strip()}"
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == "" and main_text("<article>cut &am").startswith("cut")


@pytest.mark.parametrize("wrapper", ['div class="page has-sidebar"', 'div class="no-sidebar"', 'div class="sidebar-left"', 'form id="page"'])
def test_wrappers_are_not_named_after_their_layout(wrapper):
    long = ("word " * 70).strip()
    page = f"<body><{wrapper}><div class=sidebar>Some other links</div><h1>A title</h1><p>{long}</p><p>{long}</p></{wrapper.split()[0]}><footer>Us</footer>"
    assert main_text(page).endswith(f"{long}\n{long}") and "links" not in main_text(page)


def test_long_comments_stay_out():
    long = ("word " * 70).strip()
    page = f"<article><h1>A title</h1><p>{long}</p><div class=comments>{'<p>Reader says this and that at length.</p>' * 50}</div></article>"
    assert main_text(page) == f"A title\n{long}"


def test_head_may_lack_its_end_tag():
    for start in ("<body>", ""):
        assert main_text(f"<html><head><title>No</title><style>p {{}}</style><meta charset=utf-8>{start}<main><p>Text</p></main>") == "Text"


def test_pages_keep_every_row(spark):
    pages = spark.createDataFrame([(1, "u", None, 1), (2, None, "<main><p>Hällo</p></main>", 2)], "page_id bigint, url string, html string, text int")
    assert sorted(map(tuple, extracted_pages(pages).collect())) == [(1, "u", "", 0), (2, None, "Hällo", 5)]


def test_nearest_vectors_find_nine_of_ten(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[100:160] = points[50]  # many equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, []), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = nearest_vectors(vectors, F.col("vec_id") % 50 == 0).toPandas()
    exact, hits = points.astype(float), 0
    norm = np.sqrt((exact * exact).sum(1))
    for query, near in found.groupby("query_id"):
        score = (exact * exact[query]).sum(1) / (norm * norm[query])
        score[query] = -9
        best = np.lexsort((np.arange(len(score)), -score))[:5]
        hits += len(set(best) & set(near.vec_id))
        assert near.sort_values("rank").score.tolist() == score[near.sort_values("rank").vec_id].tolist()
    assert hits >= 0.9 * 5 * 60 and len(found) == 300
    assert found[found.query_id == 100].sort_values("rank").vec_id.tolist() == [50, 101, 102, 103, 104]
    assert nearest_vectors(vectors.limit(0), F.lit(True)).collect() == []


@pytest.fixture(scope="session")
def tokens():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")


def test_pieces_equal_those_of_the_library(tokens, odd_docs):
    library, rng = merger(default_model()).library, random.Random(1)
    texts = ["".join(rng.choice(" \n\tabcdeéthe▁中1.<>😀") for _ in range(rng.randrange(60))) for _ in range(2000)] + ["<s> a", "  "]
    coded = [np.frombuffer(x, "<u4").tolist() for x in merger(default_model()).encode(texts)]
    assert coded == library.encode(texts, add_bos=True, add_eos=True)
    ids = odd_docs.select("text", encode_text(odd_docs["text"]).alias("ids")).withColumn("back", decode_ids(F.col("ids")))
    for r in ids.collect():
        assert r.ids == library.encode(r.text or "", add_bos=True, add_eos=True) and r.back == library.decode(r.ids)
    assert encoding_digests(odd_docs).count() == odd_docs.count()


def test_stages_keep_rows_without_id_and_repeated_rows_apart(spark):
    # Numbered words are made up for the test.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(80)) for x in "abcd")
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, d)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    first = corpus_pipeline.first_of_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in first) == Counter([(1, a), (None, b), (2, c), (2, d)])
    cut = corpus_pipeline.without_copied_strings(spark, docs, "")
    assert cut.columns == docs.columns and Counter(r.doc_id for r in cut.collect()) == Counter(i for i, _ in rows)
    mixed = corpus_pipeline.weighted_mix(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in mixed) == Counter(rows)


def test_pipeline_stages_pass_documents_on(tokens, spark, odd_docs, no_docs):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    for docs in (odd_docs.select(columns), no_docs.select(columns)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "").checkpoint()
            assert docs.columns == columns, name
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()


@pytest.mark.parametrize("n", [2, 3, 4, 6, 11, 20])
def test_small_tables_give_every_candidate(spark, n):
    vectors = np.random.default_rng(n).normal(size=(n, 3)).round(3)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_vectors(rows, F.lit(True)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert found == {i: [j for j in np.argsort(-(unit @ unit[i]), kind="stable").tolist() if j != i][:5] for i in range(n)}


def test_signs_are_not_letters(spark):
    rows = [(i, text, "en" if i % 2 else "de") for i, text in enumerate(["the cat and the dog", "der Hund und die Katze"] * 40)]
    rows += [(200, "😀😀😀", None), (201, "12 - 3", None), (202, "𝒜𝒷𝒸", None)]
    found = {r.doc_id: r.lang_pred for r in identified_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert found[200] == found[201] == "und" != found[202]


LONG = "This paragraph is made up for the test, and it goes on for long enough to count as running text on any page. " * 2


@pytest.mark.parametrize("inside, kept", [
    ('<p class="ad">Buy now</p>', ""), ('<figure class="ad"><figcaption>Buy now</figcaption></figure>', ""),
    ('<ul><li class="comment">Nice<li>An item</ul>', "An item"), ('<blockquote class="promo">Join us</blockquote>', ""),
    ('<div class="alert">Mind the hot surface.</div>', "Mind the hot surface."), ("<button>Go<p>More text.</p>", "More text."),
    (f'<div class="related-work"><p>{LONG}</p></div>', LONG.strip()),
    ('<div class="related"><h3>Related</h3><ul><li><a href=a>One thing</a><li><a href=b>Another</a></ul></div>', ""),
])
def test_names_inside_articles(inside, kept):
    page = f"<nav><a href=/>Home</a></nav><article><p>{LONG}</p>{inside}<p>{LONG}</p><p>The end.</p></article><footer><a href=/>Up</a></footer>"
    assert main_text(page).split("\n") == [LONG.strip(), *([kept] if kept else []), LONG.strip(), "The end."]


def test_neighbours_decide_where_names_do_not():
    text, link = "<p>" + LONG + "</p>", '<p><a href="/a">See part two</a></p>'
    assert "part two" in main_text(f"<article>{text}{link}{text}</article>")
    assert "part two" not in main_text(f"<article>{text}<p><a href=/b>Part one</a></p>{link}<p><a href=/c>Part three</a></p>{text}</article>")
