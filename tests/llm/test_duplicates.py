"""Exact and near duplicates against brute force on small made-up texts."""

from __future__ import annotations

import numpy as np

from wellspark.llm import exact_dedup, simhash_dedup
from wellspark.llm.common import written
from wellspark.llm.components import components


def test_exact_groups(spark):
    rows = [(1, "Same Text"), (2, "same text"), (3, "other"), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "SAME TEXT"), (9, "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = exact_dedup.build_index(docs, capacity=2)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.resolve(docs, index).collect()}
    assert got[1] == got[2] == (8, 3, False) and got[8] == (8, 3, True)
    assert got[4] == (5, 2, False) and got[5] == (5, 2, True)
    assert got[6] == (6, 1, True) and got[7] == (7, 1, True) and got[9] == (9, 1, True)
    loads = index.groupBy("depth", "bucket").agg({"slot": "approx_count_distinct"}).collect()
    assert max(r[2] for r in loads) <= 2
    empty = docs.limit(0)
    assert exact_dedup.resolve(empty, exact_dedup.build_index(empty)).count() == 0


def test_exact_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    pool = ["", "a", "A", "b c", "B C", "é", "É", "long " * 3000]
    rows = [(i, pool[k] if k < len(pool) else None) for i, k in enumerate(rng.integers(0, len(pool) + 1, 300))] + [(7, "a"), (7, "a")]
    groups: dict[str, list[int]] = {}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for i, t in rows:
        groups.setdefault((t or "").translate(lower), []).append(i)
    expected = sorted((i, max(g), len(g), i == max(g)) for g in groups.values() for i in g)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_dedup.resolve(docs, exact_dedup.build_index(docs, capacity=3)).drop("text_sha256")
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_search_keys_meet_for_every_small_difference():
    rng = np.random.default_rng(0)
    first = rng.integers(-(2**63), 2**63, 3000)
    second = first.copy()
    for i, n in enumerate(rng.integers(1, 4, len(first))):
        for bit in rng.choice(64, n, replace=False):
            second[i] ^= np.uint64(1 << int(bit)).astype(np.int64)
    pairs = [{}, {}]
    for side, prints, around in ((0, first, False), (1, second, True)):
        for row, key in zip(*simhash_dedup.search_keys(prints, around)):
            pairs[side].setdefault(int(row), set()).add(int(key))
    assert all(pairs[0][i] & pairs[1][i] for i in range(len(first)))


def _groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3:
                    group[a], changed = group[b], True
    return group


def test_near_groups_equal_brute_force(spark):
    base = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join(base[: 300 - i])) for i in range(12)] + [(20, None), (21, " \n"), (22, "two Words"), (23, "TWO words")]
    rows += [(30 + i, " ".join(f"t{i}x{k}" for k in range(20))) for i in range(10)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, simhash string")
    prints = {i: simhash_dedup.fingerprint(t.encode() if t is not None else None) for i, t in rows}
    expected = _groups(prints)
    assert prints[20] == prints[21] == 0 and expected[23] == 22 and len(set(expected.values())) < len(rows) - 4
    got = {r.doc_id: r.component_id for r in simhash_dedup.near_groups(docs).collect()}
    assert got == expected
    kept = simhash_dedup.keep_one(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash_dedup.near_groups(docs.limit(0)).count() == 0


def test_search_keys_are_never_broadcast(spark):
    prints = spark.createDataFrame([(1, 0), (2, 7), (3, 255)], "id long, simhash long")
    plan = simhash_dedup.near_links(written(prints, "few-prints"))
    assert "Broadcast" not in plan._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in plan.collect()} == {(1, 2)}


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
