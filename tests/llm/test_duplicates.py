"""Repeated passages, near-duplicate classes and benchmark passages against brute force."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.llm.conftest import prose
from tickvault.llm import contamination, seen_twice
from tickvault.llm.components import components
from tickvault.llm.contamination import find_contamination
from tickvault.llm.jaccard import _candidates, near_duplicates, set_id, signature
from tickvault.llm.passages import remove_repeated_passages

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def texts(df):
    return {r.doc_id: r.text or "" for r in df.collect()}


@pytest.mark.parametrize("window", [5, 50])
def test_passages_of_earlier_documents_go(documents, window):
    found = {r.doc_id: r for r in remove_repeated_passages(documents, window).collect()}
    first, split = {}, {k: SPLIT.findall(t) for k, t in sorted(texts(documents).items())}
    for key, words in split.items():
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), key)
    for key, words in split.items():
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < key for j in range(i, i + window)}
        assert (found[key].n_words, found[key].n_removed) == (len(words), len(gone))
        assert found[key].text == " ".join(w for i, w in enumerate(words) if i not in gone)


def classes(sets, percent):
    parent = {k: k for k in sets}

    def find(k):
        return k if parent[k] == k else find(parent[k])

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {k: find(k) for k in sets}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_match_all_pairs(spark, documents, n, percent):
    chain = prose(20, 120).split()
    rows = [(900 - i, " ".join(chain[:i * 3] + [f"new{j}" for j in range(i * 3)] + chain[i * 3:])) for i in range(12)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {}
    for key, text in texts(docs).items():
        words = SPLIT.findall("".join(c.lower() if c.isascii() else c for c in text))
        sets[key] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    want = classes(sets, percent)
    found = {r.doc_id: r for r in near_duplicates(docs, n, percent).collect()}
    assert {k: r.component_id for k, r in found.items()} == want
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(s) for k, s in sets.items()}


def test_near_duplicates_meet_among_many_copies(spark, monkeypatch):
    """With far more exact copies than the filters have room for, pairs that share rare shingles still link."""
    monkeypatch.setattr(seen_twice, "MAX_LOG_CELLS", 6)
    rows = [(i, prose(40, 60)) for i in range(600)]
    for i in range(1000, 1020, 2):
        words = prose(i, 200).split()
        rows += [(i, " ".join(words)), (i + 1, " ".join([*words[:-1], "changed"]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: 0 if k < 600 else k - k % 2 for k, _ in rows}


def test_only_sets_that_may_link_are_paired_under_a_shingle():
    """Unrelated sets that share one rare shingle stay apart; no pair that links is lost, whatever the sizes."""
    rng = np.random.default_rng(5)
    sets = [rng.integers(0, 2**63, n).astype(np.uint64) for n in (20, 60, 64, 130, 500, 3000) for _ in range(4)]
    linked = [np.append(s[:-(len(s) // 20) or None], rng.integers(0, 2**63, len(s) // 25).astype(np.uint64)) for s in sets]
    names = {set_id(s): i % len(sets) for i, s in enumerate(sets + linked)}
    rows = pd.DataFrame([{"token": 1, "set_id": set_id(s), "n_shingles": len(s), "signature": signature(s)} for s in sets + linked])
    pairs = [tuple(p) for p in _candidates(rows, 90).to_numpy().tolist()]
    assert {names[a] for a, b in pairs if names[a] == names[b]} == set(range(len(sets)))
    assert sum(names[a] != names[b] for a, b in pairs) <= 8  # of 1,104


def test_many_near_copies_are_connected_without_all_their_pairs():
    """Near copies that meet under several shingles give a row each and stay one group; a stranger among them stays out."""
    rng = np.random.default_rng(6)
    base, stranger = (rng.integers(0, 2**63, 400).astype(np.uint64) for _ in range(2))
    near = [np.append(base[:-1], np.uint64(i)) for i in range(200)]
    rows = pd.DataFrame([{"token": token, "set_id": set_id(s), "n_shingles": len(s), "signature": signature(s)}
                         for token in range(3) for s in [*near[token * 50:token * 50 + 100], stranger]])
    found = _candidates(rows, 90)
    assert len(found) == 199
    assert set(found["a"]) | set(found["b"]) == {set_id(s) for s in near} and found["b"].nunique() == 1


def test_sketch_cells_take_two_bytes():
    """What is shuffled per counted key stays near its place in a bucket, and hits beyond the highest count are left out."""
    found = np.random.default_rng(3).integers(0, 1 << 20, 200_000)
    rows = list(seen_twice.filed([found[:100_000], found[100_000:], np.full(50_000, 7)], 2))
    assert sum(len(c) for b in rows for c in b.column("cells").to_pylist()) <= 2 * 200_002
    back = np.concatenate([np.frombuffer(c, np.uint16).astype(int) + (k << 16) for b in rows for k, c in zip(b["bucket"].to_pylist(), b["cells"].to_pylist())])
    assert set(back.tolist()) == {7, *found.tolist()} and (back == 7).sum() == 2


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_benchmark_windows_match_brute_force(spark, documents, monkeypatch):
    whole = texts(documents)
    items = [("b1", " ".join(whole[0].split()[20:45])), ("b2", "One!"), ("b3", prose(30, 30)), ("b4", None), ("b5", "..."),
             ("b1b", "X " + " ".join(whole[15].upper().split()[100:110])), (None, " ".join(whole[15].split()[200:212]))]
    split, win = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), defaultdict(set)

    def fold(t):
        return split.findall("".join(c.lower() if c.isascii() else c for c in t or ""))

    for item, text in items:
        words = fold(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            win[tuple(words[i:i + n])].add(item)
    want = {}
    for key, text in whole.items():
        words, hit, here = fold(text), set(), set()
        for n in {len(w) for w in win}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in win:
                    here |= win[tuple(words[i:i + n])]
                    hit |= set(range(i, i + n))
        want[key] = (len(words), len(hit), sorted(here - {None}))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for part_bytes in (contamination.PART_BYTES, 100):  # a large benchmark is taken in parts
        monkeypatch.setattr(contamination, "PART_BYTES", part_bytes)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(documents, benchmark).collect()} == want
    assert find_contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_empty_tables(no_documents):
    assert remove_repeated_passages(no_documents).count() == 0
    assert near_duplicates(no_documents).count() == 0
    assert find_contamination(no_documents, no_documents, item="doc_id").count() == 0
