"""Deduplication against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from clickflow.llm import near_dedup, suffix_dedup
from clickflow.llm.components import components
from clickflow.llm.near_dedup import near_duplicates, overlaps
from clickflow.llm.substring_dedup import levels, without_repeats
from clickflow.llm.suffix_dedup import whole_characters, without_earlier_strings
from clickflow.llm.suffixes import suffix_order


def _rows(docs):
    return sorted((r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect())


@pytest.mark.parametrize("window", [1, 5, 35])
def test_repeated_passages_go_everywhere(odd_docs, window):
    words = [(i, t.split()) for i, t in _rows(odd_docs)]
    found = Counter(tuple(w[i:i + window]) for _, w in words for i in range(len(w) - window + 1))
    expected = []
    for doc, w in words:
        gone = {j for i in range(len(w) - window + 1) if found[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        expected.append((doc, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    assert sorted(map(tuple, without_repeats(odd_docs, window).collect())) == expected
    assert levels(35) == [9, 18, 35] and all(b <= 2 * a for a, b in zip(levels(window), levels(window)[1:]))


@pytest.mark.parametrize("length", [4, 50])
def test_strings_of_earlier_documents_go(odd_docs, length):
    seen, expected = set(), []
    for doc, text in _rows(odd_docs):
        gone, own = np.zeros(len(text) + 1, bool), [text[i:i + length] for i in range(len(text) - length + 1)]
        for i, string in enumerate(own):
            if string in seen:
                gone[i:i + length] = True
        seen.update(own)
        expected.append((doc, len(text), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), bytes(b for b, g in zip(text, gone) if not g)))
    found = without_earlier_strings(odd_docs, length)
    assert sorted((*r[:4], bytes(r[4])) for r in found.collect()) == expected
    assert {r[0] for r in found.select(whole_characters(found["text"])).collect()} <= {e[4].decode("utf-8", "ignore") for e in expected}


def test_rows_with_equal_ids_leave_each_other_alone(spark):
    docs = spark.createDataFrame([(1, "s" * 60), (1, "s" * 60), (2, "s" * 60), (None, "t" * 60), (3, "t" * 60)], "doc_id bigint, text string")
    found = Counter((r.doc_id, r.n_removed) for r in without_earlier_strings(docs).collect())
    assert found == {(1, 0): 2, (2, 60): 1, (None, 0): 1, (3, 60): 1}


def test_blocks_send_one_piece_for_each_range_of_keys(spark, monkeypatch, tmp_path):
    judge = suffix_dedup._judge

    def counting(length):
        def counted(pieces):
            (tmp_path / str(hash(pieces["text"][0].as_py()))).write_text(str(len(pieces)))
            return judge(length)(pieces)
        return counted

    monkeypatch.setattr(suffix_dedup, "_judge", counting)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 1 << 14)
    text = np.random.default_rng(5).integers(97, 123, 1 << 14, np.uint8).tobytes().decode()  # made up for the test
    docs = spark.createDataFrame([(i, text) for i in range(40)], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.n_removed) for r in without_earlier_strings(docs).collect()) == [(0, 0), *((i, len(text)) for i in range(1, 40))]
    assert sum(int(f.read_text()) for f in tmp_path.iterdir()) == 40 * 3


def test_suffixes_are_in_order():
    rng = np.random.default_rng(3)
    for n in range(1, 150):
        text = np.append(np.tile(rng.integers(1, 2 + n % 4, n), 1 + n % 3), 0)
        order = [i for i in suffix_order(text, len(text)) if i < len(text) - 1]
        assert order == sorted(range(len(text) - 1), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("size, tile", [(2, 1 << 16), (2, 20), (5, 1 << 16)])
def test_near_duplicates_match_all_pairs(odd_docs, monkeypatch, size, tile):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", tile)
    sets = {}
    for doc, text in _rows(odd_docs):
        words = bytes(b + 32 if 65 <= b <= 90 else b for b in text).split()
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {doc: doc for doc in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in links:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(odd_docs, size).collect()
    assert sorted(map(tuple, found)) == [(d, len(sets[d]), group[d]) for d in sorted(sets)]
    assert len(set(group.values())) < len(group)


def test_rows_without_id_join_their_group(spark):
    text = " ".join(f"w{i}" for i in range(100))
    near, other = text.replace("w50", "changed"), " ".join(f"v{i}" for i in range(100))
    rows = [(7, text), (None, text), (None, text), (5, near), (None, near), (None, other), (None, other), (8, "alone"), (None, "")]
    found = near_duplicates(spark.createDataFrame(rows[:5] + rows[7:], "doc_id bigint, text string"), 2).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(7, 5): 1, (5, 5): 1, (None, 5): 3, (8, 8): 1, (None, None): 1}
    # Different texts with equal ids are different documents.
    found = near_duplicates(spark.createDataFrame([(7, text), (5, other), (5, near), (None, other)], "doc_id bigint, text string"), 2).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(7, 5): 1, (5, 5): 2, (None, 5): 1}
    found = near_duplicates(spark.createDataFrame(rows[5:7], "doc_id bigint, text string"), 2).collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(None, None)] * 2


@pytest.mark.parametrize("retained", [1, 4, 100])
def test_overlaps_within_the_smallest_values(retained):
    rng = np.random.default_rng(5)
    one, *others = (np.unique(rng.integers(-20, 20, n)) for n in (12, 1, 5, 30, 12))
    shared, union = overlaps(one, others, retained)
    for other, both, size in zip(others, shared, union):
        smallest = np.union1d(one, other)[:retained]
        assert (both, size) == (np.isin(smallest, np.intersect1d(one, other)).sum(), len(smallest))


def test_marks_rule_out_no_similar_pair_and_few_others_remain():
    rng = np.random.default_rng(5)
    sets = []
    for n in (1, 3, 30, 130, 500):  # sizes on both sides of a power of two
        original = rng.integers(-1 << 62, 1 << 62, n)
        for share in np.linspace(0, 0.3, 30):
            kept = original[rng.random(n) >= share]
            sets.append(np.unique(np.append(kept, rng.integers(-1 << 62, 1 << 62, max(1, int(share * n))))))
    sizes, group = np.array([len(s) for s in sets]), np.arange(len(sets)) // 2
    similarity = {}
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j]:
                both = len(np.intersect1d(a, sets[j]))
                similarity[j, i] = both / (len(a) + len(sets[j]) - both)
    found = {(int(a), int(b)) for a, b in near_dedup.near_pairs(np.arange(len(sets)), group, sizes, [near_dedup.marks(s) for s in sets], 80, False)}
    assert {pair for pair, s in similarity.items() if s >= 0.8} <= found
    assert not [pair for pair in found if similarity[pair] < 0.7 and sizes[pair[0]] > 100]


def test_members_with_more_than_their_likeliest_pairs_are_named():
    original = np.random.default_rng(5).integers(-1 << 62, 1 << 62, 200)
    sets = [np.unique(original[i:]) for i in (0, 1, 5, 9)]  # each differs from the first by so many
    rest = np.arange(4), np.arange(4), np.array([len(s) for s in sets]), [near_dedup.marks(s) for s in sets], 80
    everything = {(a, b) for b in range(4) for a in range(b)}
    assert set(near_dedup.near_pairs(*rest, 0)) == set(near_dedup.near_pairs(*rest, 3)) == everything
    few = set(near_dedup.near_pairs(*rest, 1))
    assert {(a, a) for a in range(1, 3)} <= few and (0, 1) in few and (0, 3) not in few


def test_lists_with_more_pairs_are_compared_again(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LIKELIEST", 1)
    rng, docs = np.random.default_rng(7), []
    for i in range(40):  # made up for the test: each text has other words changed
        words = [f"w{k}" for k in range(200)]
        for at in rng.choice(200, 4 + i % 8, replace=False):
            words[at] = f"x{i}-{at}"
        docs.append((i, " ".join(words)))
    sets = [{*zip(t.split(), t.split()[1:])} for _, t in docs]
    group = list(range(40))
    links = [(a, b) for b in range(40) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string"), 2).collect()
    assert [r.component_id for r in sorted(found)] == group and 1 < len(set(group)) < 40


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 102), (102, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 102: 100}


def test_empty_tables(no_docs):
    for result in (without_repeats(no_docs), without_earlier_strings(no_docs), near_duplicates(no_docs)):
        assert result.collect() == []
