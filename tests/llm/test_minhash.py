"""Near copies by minimum hashes against brute force."""

import numpy as np
import pytest

from botsieve.llm import minhash
from tests.llm.samples import documents, texts
from tests.llm.test_copies import components


@pytest.mark.parametrize("blocks", [2000, 3])
def test_near_copies(spark, monkeypatch, blocks):
    monkeypatch.setattr(minhash, "GROUP_SETS", blocks)
    base = [f"w{k}" for k in range(100)]
    chain = [" ".join(base[k:] + [f"z{j}" for j in range(k)]) for k in range(0, 60, 4)]  # neighbours are alike, the ends aren't
    found = texts(many=150) + chain
    sets = {}
    for k, text in enumerate(found):
        own = (text or "").encode().lower().split()
        sets[k] = {tuple(own[i : i + 2]) for i in range(max(1, len(own) - 1))} if own else set()
    want = {k: (len(sets[k]), x, x == k) for k, x in components(sets, 80).items()}
    got = minhash.near_copies(documents(spark, found)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == want
    assert len(got) == len(found) and sum(x[2] for x in want.values()) < len(found) - 50


@pytest.mark.parametrize("size", [5, 60, 2000])
def test_signatures_agree_as_sets_do(size):
    pick, pairs = np.random.default_rng(size), 400
    shared = []
    for _ in range(pairs):
        tokens = np.sort(pick.integers(0, 1 << 48, size * 9 // 8 + 1, np.uint64))
        gone = max(1, round(len(tokens) / 10))
        one, other = tokens[gone:], tokens[:-gone]
        found = minhash.band_hashes(np.concatenate((one, other)), np.array([len(one), len(other)]))
        shared.append((len(tokens) - 2 * gone) / len(tokens) < 0.8 or (found[0] == found[1]).any())
    assert np.mean(shared) >= 0.995


def test_every_link_of_a_group_is_found():
    pick = np.random.default_rng(3)
    for _ in range(40):
        base = [np.unique(pick.integers(0, 60, 30)) for _ in range(4)]
        sets = [np.unique(np.append(np.delete(base[k % 4], pick.integers(0, 20, 2)), pick.integers(0, 60, 2))).astype(np.uint64) for k in range(24)]
        want = components({k: set(x.tolist()) for k, x in enumerate(sets)}, 80)
        links, _ = minhash.similar_sets(np.concatenate(sets), np.array([len(x) for x in sets]), [0], 80, True)
        top = {k: k for k in range(24)}
        for a, b in links:
            low, high = sorted((top[a], top[b]))
            top = {k: low if x == high else x for k, x in top.items()}
        assert top == want


def test_odd_rows(spark):
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "alone here"), (None, None), (4, "")]
    found = minhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True), (None, 1, None, True), (None, 0, None, True), (4, 0, 4, True)], key=str
    )
    assert minhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
