"""The conversation trie against a brute-force count of prefixes (made-up chat turns)."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from wellspark.llm import conversation_trie
from wellspark.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string, words string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    words = {p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0 for p in members}
    out = set()
    for p, convs in members.items():
        below = [q for q in members if q[: len(p)] == p]
        children = [q for q in below if len(q) == len(p) + 1]
        leaves = [q for q in below if not any(len(r) == len(q) + 1 and r[: len(q)] == q for r in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(p))
        out.add((
            min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), len(children), len(leaves),
            sum((len(members[q]) - 1) * words[q] for q in below), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("waiting", [conversation_trie.WAITING, 3])
def test_nodes_match_brute_force(spark, monkeypatch, waiting):
    rng = random.Random(4)
    text = lambda: rng.choice(["yes", "no way", "a\x1fb c", "", "é è x"])
    conversations = {i: [(rng.choice("ab"), text()) for _ in range(rng.randint(1, 5))] for i in range(150)}
    conversations |= {200 + i: conversations[0] for i in range(40)}  # many copies of one conversation
    conversations[300] = [("a", "yes")] * 150  # a very long one
    conversations[301] = [("a", "yes")] * 140 + [("b", "word " * 5000)]
    rows = [(c, t, r or None, x or None, "p", "w") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    messages = spark.createDataFrame(rows, SCHEMA)
    conversations[400] = []  # known, but without messages
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    real = conversation_trie._peel

    def peel(batches):  # workers take the limit from here
        conversation_trie.WAITING = waiting
        return real(batches)

    monkeypatch.setattr(conversation_trie, "_peel", peel)
    got = [tuple(r) for r in prefix_trie(messages, everyone).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(conversations)


def test_odd_messages(spark):
    rows = [(1, None, None, None), (1, 2, "a", "x"), (1, 2, "a", "x"), (None, 1, "a", "lost"), (2, 0, "", "")]
    got = {r.depth: r for r in prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert sorted(got) == [0, 1, 2, 3] and got[1].n_convs == 2 and got[0].conv_id == 1 and got[0].parent_conv_id is None
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
