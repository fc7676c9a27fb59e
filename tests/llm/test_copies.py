"""Exact and near copies against brute force."""

import re
import time
from itertools import combinations, permutations

import duckdb
import numpy as np
import pytest

from botsieve.llm import exact_dedup, ngram_join
from tests.llm.samples import documents, texts


@pytest.mark.parametrize("cells", [exact_dedup.MAX_FILTER_CELLS, 256])
def test_exact_copies(spark, cells):
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(documents(spark), cells).collect()}
    groups: dict[str, list] = {}
    for k, text in enumerate(texts()):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), k))
    assert len(found) == sum(map(len, groups.values()))
    for group in groups.values():
        for _, k in group:
            assert (found[k]["keep_id"], found[k]["group_size"], found[k]["kept"]) == (min(group)[1], len(group), k == min(group)[1])


def test_exact_copies_match_sql(spark, small_dir):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    want = con.sql(exact_dedup.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_duplicate_groups(spark, small_dir).collect())) == sorted(want)


def test_repeated_rows_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "other"), (None, "a  b"), (None, "c"), (2, "c")], "doc_id long, text string")
    kept = exact_dedup.drop_exact_duplicates(rows).collect()
    assert sorted((r[0] or -1, r[1].replace(" ", "")) for r in kept if r[0]) == [(1, "other"), (2, "c")]
    assert [r[1] for r in kept if r[0] is None] in (["a  b"], ["a  b", "c"])


def components(sets: dict, percent: int) -> dict:
    top = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top[a], top[b]))
            top = {k: low if x == high else x for k, x in top.items()}
    return top


@pytest.mark.parametrize(("words", "percent", "blocks"), [(4, 85, 2000), (5, 80, 3)])
def test_near_copies(spark, monkeypatch, words, percent, blocks):
    monkeypatch.setattr(ngram_join, "GROUP_SETS", blocks)
    base = [f"w{k}" for k in range(100)]
    chain = [" ".join(base[k:] + [f"z{j}" for j in range(k)]) for k in range(0, 40, 3)]  # neighbours are alike, the ends aren't
    found = texts() + chain
    sets = {}
    for k, text in enumerate(found):
        own = (text or "").encode().lower().split()
        sets[k] = {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    want = {k: (len(sets[k]), x) for k, x in components(sets, percent).items()}
    got = ngram_join.near_duplicates(documents(spark, found), words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
    assert len(got) == len(found) and len({x for _, x in want.values()}) < len(found) - 20


def test_linked_sets_compare_only_candidates_in_a_large_group():
    # Each set shares its first n-gram with the next one, so all are one group, but only sets 0 and 1 are alike.
    sets = [np.array([k, k + 1, *range(10_000 + 100 * k, 10_098 + 100 * k)], np.uint64) for k in range(3000)]
    sets[1] = np.concatenate(([1, 2], sets[0][2:])).astype(np.uint64)
    start = time.process_time()
    assert ngram_join.linked_sets(sets, [100] * 3000, 85) == [(0, 1)]
    assert time.process_time() - start < 15  # comparing all with all takes minutes


def test_linked_sets_keep_every_connection():
    pick = np.random.default_rng(3)
    for _ in range(30):
        base = [np.unique(pick.integers(0, 60, 30)) for _ in range(4)]
        sets = [np.unique(np.append(np.delete(base[k % 4], pick.integers(0, 20, 2)), pick.integers(0, 60, 2))).astype(np.uint64) for k in range(24)]
        want = components({k: set(x.tolist()) for k, x in enumerate(sets)}, 80)
        top = {k: k for k in range(24)}
        for a, b in ngram_join.linked_sets(sets, [len(x) for x in sets], 80):
            low, high = sorted((top[a], top[b]))
            top = {k: low if x == high else x for k, x in top.items()}
        assert top == want


def test_chains_of_revisions_stay_connected_in_any_order():
    revisions = [np.arange(2 * k, 2 * k + 20, dtype=np.uint64) for k in range(6)]  # only neighbours are similar
    for order in permutations(range(6)):
        links = ngram_join.linked_sets([revisions[k] for k in order], [20] * 6, 80)
        assert len(links) == 5 and all(abs(order[a] - order[b]) == 1 for a, b in links)
