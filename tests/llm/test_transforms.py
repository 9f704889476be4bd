"""Fingerprints, fill-in-the-middle and importance sampling against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm.fingerprints import documents_nearby, likeness, near_fingerprints, text_fingerprints
from clickflow.llm.importance import cutoff, importance_sample
from clickflow.llm.jobs import benchmark_like_sample, fill_in_middle_digests
from clickflow.llm.middle import CharacterIndex, fill_in_middle, restored_text

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def draws(text: str) -> list[int]:
    digest = hashlib.sha256(text.encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]


# --- fill in the middle ----------------------------------------------------

def rearranged(doc_id: int, text: str | None, unit: str) -> tuple:
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text) if unit == "word" else list(text)
    a, b, c, d = draws(f"42:{doc_id}")
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text, text
    form = "spm" if d % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), output, text


@pytest.fixture(scope="module")
def marked_docs(spark, odd_docs):
    """Odd texts, and some made up for the test that hold marks, halves of marks or characters of all sizes."""
    more = ["a <P> b", "<S>", "x<M>", *["<<S >P> <M <", "é 中\t😀  <", "< P\n>", " a", "a ", "😀😀 é"] * 8]
    rows = [(1000 + i, t) for i, t in enumerate(more)]
    return odd_docs.unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"), allowMissingColumns=True)


@pytest.mark.parametrize("unit", ["word", "character"])
def test_fill_in_middle(marked_docs, unit):
    moved = fill_in_middle(marked_docs, unit=unit).withColumn("text", restored_text(F.col("output"), F.col("form")))
    found = sorted(map(tuple, moved.collect()))
    assert found == sorted(rearranged(r.doc_id, r.text, unit) for r in marked_docs.collect())
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_fill_in_middle_of_repeated_rows_null_ids_and_no_rows(spark, no_docs):
    rows = spark.createDataFrame([(1, "a b c")] * 3 + [(None, "a b")] * 2, "doc_id bigint, text string")
    assert sorted(Counter(map(tuple, fill_in_middle(rows).collect())).values()) == [2, 3]
    assert fill_in_middle(no_docs).collect() == []
    with pytest.raises(ValueError):
        fill_in_middle(no_docs, unit="line")


def test_character_index_converts_both_ways():
    text = "aé中😀b" * 50 + "plain"
    starts = np.cumsum([0] + [len(c.encode()) for c in text])
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    assert index.to_characters(starts).tolist() == list(range(len(text) + 1))
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == starts.tolist()


def test_fill_in_middle_digests(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    expected = {i: rearranged(i, t, "word") for i, t in texts.items()}
    for r in fill_in_middle_digests(spark, small_dir).collect():
        want = expected.pop(r.doc_id)
        assert tuple(r)[:5] == want[:5]
        assert [r.output_sha256, r.restored_sha256] == [hashlib.sha256(t.encode()).hexdigest() for t in want[5:]]
    assert not expected


# --- importance sampling ---------------------------------------------------

def sample(docs: dict, target: list, longest: int = 1) -> list[tuple]:
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    held = {i: features(t) for i, t in docs.items()}
    s = Counter(b for _, runs in held.values() for b in runs)
    t = Counter(b for text in target for b in features(text)[1])
    n, m = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    scored = {}
    for i, (words, runs) in held.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in runs)
        noise = math.floor(-1000 * math.log(-math.log((draws(f"2024:{i}")[0] + 0.5) / 4294967296)))
        scored[i] = words, len(runs), weight, weight + noise
    order = sorted((i for i in scored if scored[i][0] >= 20), key=lambda i: (-scored[i][3], i))
    rank = {i: at + 1 for at, i in enumerate(order[:len(order) // 10])}
    return sorted((i, *v[1:], rank.get(i)) for i, v in scored.items())


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_sample(spark, odd_docs, longest):
    target = ["a cab a bed", None, "", "FACE é中 bad 12"]
    found = importance_sample(odd_docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert sorted(map(tuple, found.collect())) == sample({r.doc_id: r.text for r in odd_docs.collect()}, target, longest)


def test_importance_sample_of_tables(spark, small_dir):
    docs, target = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = sample({r.doc_id: r.text for r in docs.collect()}, [r.text for r in target.collect()])
    assert sorted(map(tuple, benchmark_like_sample(spark, small_dir).collect())) == expected


def test_importance_sample_of_repeated_rows_and_no_rows(spark, no_docs):
    rows = spark.createDataFrame([(i // 5 or None, "word " * 30) for i in range(100)], "doc_id bigint, text string")
    target = spark.createDataFrame([("word",)], "text string")
    assert sorted(r.rank for r in importance_sample(rows, target).collect() if r.rank) == list(range(1, 11))
    assert importance_sample(no_docs, target).collect() == []
    assert {r.weight for r in importance_sample(rows, target.limit(0)).collect()} != {None}


@pytest.mark.parametrize("spread", [1, 3, 10**12])
def test_cutoff_among_ties(spark, spread):
    rng = random.Random(spread)
    rows = [(i, rng.randrange(spread)) for i in range(3000)]
    scored = spark.createDataFrame(rows, "doc_id bigint, score bigint")
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    for k in (1, 300, 2999, 3000):
        assert cutoff(scored, k, 3000) == (order[k - 1][1], order[k - 1][0])


# --- fingerprints ----------------------------------------------------------

def test_fingerprints_follow_the_text(spark, odd_docs, no_docs):
    rng = random.Random(3)
    text = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    near, half, other = text.copy(), text[:200] + [f"v{i}" for i in range(200)], [f"u{i}" for i in range(400)]
    near[7] = "changed"
    rows = spark.createDataFrame(list(enumerate(map(" ".join, (text, near, half, other, text)))), "doc_id bigint, text string")
    prints = {r.doc_id: r.fingerprint for r in text_fingerprints(rows).collect()}
    assert prints[0] == prints[4] and all(re.fullmatch("[0-9a-f]{32}", p) for p in prints.values())
    pairs = spark.createDataFrame([(i, prints[0], prints[i]) for i in (4, 1, 2, 3)], "i int, a string, b string")
    same, little, much, unlike = (r.x for r in pairs.orderBy(F.col("i") % 4, "i").select(likeness(F.col("a"), F.col("b")).alias("x")).collect())
    assert same == 1 and 0.9 < little < 1 and 0.55 < much < 0.8 and 0.35 < unlike < 0.65

    found = text_fingerprints(odd_docs.select("doc_id", "text")).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    by_text = {}
    for r in found:
        assert by_text.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
    assert len(found) == len(texts) and by_text[None] == by_text[""] == by_text[" \n\t "] == "0" * 32
    assert text_fingerprints(no_docs.select("doc_id", "text")).collect() == []


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_search_finds_all_near_fingerprints(spark, radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(128) for _ in range(60)]
    for v in values[:40]:
        for _ in range(4):
            bits = rng.sample(range(128), rng.randrange(2 * radius + 2))
            values.append(v ^ sum(1 << b for b in bits))
    values += [0, (1 << 128) - 1, values[0]]
    stored = spark.createDataFrame([(f"{v:032x}",) for v in values] + [(None,)], "fingerprint string")
    wanted = stored.limit(30)
    queries = {r.fingerprint for r in wanted.collect()}
    expected = {(q, f"{v:032x}", d) for q in queries for v in values if (d := (int(q, 16) ^ v).bit_count()) <= radius}
    found = list(map(tuple, near_fingerprints(wanted, stored, radius).collect()))
    assert len(found) == len(set(found)) and set(found) == expected
    counts = {q: sum((int(q, 16) ^ v).bit_count() <= radius for v in values) for q in queries}
    assert {r.fingerprint: r.n_near for r in documents_nearby(wanted, stored, radius).collect()} == counts
