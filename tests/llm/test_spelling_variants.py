"""Spelling variants against brute force over made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from wellspark.llm.spelling_variants import group_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 6)
    n = {w: c for w, c in n.items() if c >= 5}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_variants_match_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(6, 8))) for _ in range(250)}
    counts = {w: rng.choice([3, 5, 6, 30, 200]) for w in words}
    counts |= {"color" + "s" * k: 5 ** (4 - k) for k in range(1, 4)} | {"x" * 3000: 5, "x" * 3001: 25, "ÉCOLES": 40, "école": 50}
    chain = {"spelling": 3200, "speling": 640, "spelin": 0, "sspeling": 128, "sspelingg": 25, "ssspelingg": 5}
    pool = [w for w, c in (counts | chain).items() for _ in range(c)]
    rng.shuffle(pool)
    texts = [" ".join(w.upper() if rng.random() < 0.2 and w.isascii() else w for w in pool[i::40]) for i in range(40)]
    texts += [None, "", "12345678", "a" + "-×b" * 5000]
    expected = brute_force(texts)
    assert ("ssspelingg", "sspelingg", "spelling", 5, 1, 25) in expected
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    got = [tuple(r) for r in group_variants(docs).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert group_variants(docs.limit(0)).count() == 0
