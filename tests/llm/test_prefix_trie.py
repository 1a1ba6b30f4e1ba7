"""The prefix trie against plain Python, with shards of all sizes."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from surveylake.llm import prefix_trie as PT

# Conversations made up for the test, as (role, text) turns: equal ones, one inside another, and one without turns.
A, B, C, D = ("user", "hello"), ("assistant", "hi"), ("user", ""), ("userhello", "")
CONVERSATIONS = {
    9: [A, B], 2: [A, B], 30: [A, B], 4: [A, B, C], 5: [A], 6: [C], 7: [], 8: [A, B, C, A, A, A, A], 10: [D, B], 11: [B] * 40, 12: [B] * 39 + [A],
    **{100 + i: [A, B, C, A] for i in range(50)}, **{200 + i: [C, ("user", str(i // 3))] for i in range(30)},
}


def _expected() -> dict:
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in CONVERSATIONS.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    sums, out = {}, {}
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        sums[p] = (sum(sums[k][0] for k in children[p]) or 1, own + sum(sums[k][1] for k in children[p]))
        ends = sorted(c for c in members[p] if len(CONVERSATIONS[c]) == len(p))
        parent = min(members[p[:-1]]) if p else None
        out[min(members[p]), len(p)] = (parent, len(members[p]), len(children[p]), *sums[p], ends)
    return out


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, i, role, text, "x") for c, t in CONVERSATIONS.items() for i, (role, text) in enumerate(t)]
    return PT.turn_keys(spark.createDataFrame([*rows, (7, None, None, None, "x")], "conv_id long, position long, role string, text string, ends string"))


@pytest.mark.parametrize("cells", [4_000_000, 500, 40])
def test_nodes_match_brute_force(turns, monkeypatch, cells):
    monkeypatch.setattr(PT, "CELLS", cells)
    nodes, ends = PT.prefix_trie(turns)
    ending = defaultdict(list)
    for r in sorted(ends.collect(), key=lambda r: r.part):
        ending[r.conv_id, r.depth] += r.ends
    got = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, ending[r.conv_id, r.depth])
        for r in nodes.collect()
    }
    assert got == _expected()
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in PT.listed_digests(ends).collect()}
    assert digests == {k: hashlib.sha256(",".join(map(str, e)).encode()).hexdigest() for k, e in ending.items() if e}


def test_no_conversations_give_no_nodes(turns):
    nodes, ends = PT.prefix_trie(turns.limit(0))
    assert nodes.collect() == [] and ends.collect() == [] and PT.listed_digests(ends).collect() == []


def test_missing_values_count_as_empty(spark):
    rows = [(1, 0, None, None), (2, 0, "", ""), (2, 0, "", "")]
    nodes, _ = PT.prefix_trie(PT.turn_keys(spark.createDataFrame(rows, "conv_id long, position long, role string, text string")))
    assert {(r.conv_id, r.depth, r.n_convs) for r in nodes.collect()} == {(1, 0, 2), (1, 1, 2), (2, 2, 1)}
