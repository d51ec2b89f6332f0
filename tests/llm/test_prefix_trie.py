"""The trie of small, made-up conversations against one built in plain Python."""

import hashlib
import re

import pytest

from earshot.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, found = {}, {}, {}
    for number, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(number)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [found[c] for c in children.get(node, [])]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        ends = ",".join(str(n) for n in sorted(members[node]) if len(talks[n]) == len(node))
        found[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                       sum(b[5] for b in below) or 1, (len(members[node]) - 1) * words + sum(b[6] for b in below),
                       hashlib.sha256(ends.encode()).hexdigest())
    return sorted(found.values(), key=repr)


def rows_of(talks: dict) -> list[tuple]:
    return [(n, k, role, text) for n, turns in talks.items() for k, (role, text) in enumerate(turns)]


TALKS = {
    5: [("user", "hello there"), ("assistant", "good day"), ("user", "bye")],
    3: [("user", "hello there"), ("assistant", "good day")],
    9: [("user", "hello there"), ("assistant", "what is it")],
    4: [("user", "hello there"), ("assistant", "good day"), ("user", "bye")],
    7: [("user", "other"), ("assistant", "")],
    8: [],
    6: [],
    1: [("", "user:hello\tthere"), ("user", "")],
}


@pytest.mark.parametrize("slots", [1, 1 << 16])
def test_trie_equals_plain_one_however_small_the_sketch(spark, monkeypatch, slots):
    monkeypatch.setattr(prefix_trie, "FEWEST_SLOTS", slots)
    monkeypatch.setattr(prefix_trie, "MOST_SLOTS", slots)
    talks = {**TALKS, **{n: TALKS[5] for n in range(20, 40)}}
    turns = spark.createDataFrame(rows_of(talks), TURNS)
    ids = spark.createDataFrame([(n,) for n in talks], "conv_id long")
    found = sorted((tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()), key=repr)
    assert found == plain_trie(talks)


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a b"), (1, 0, "user", "a b"), (2, 3, "", ""), (None, 0, "user", "lost")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as depth", "'x' as opening"))
    talks = {1: [("", ""), ("user", "a b"), ("user", "a b")], 2: [("", "")]}
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_trie(talks)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
