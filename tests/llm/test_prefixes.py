"""The conversation trie against one built of dictionaries. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from growthlens.llm import prefixes

SCHEMA = "conv_id long, position long, role string, text string, depth int"


def plain_trie(talks: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        below[node] = own + sum(below[c][0] for c in children[node]), sum(below[c][1] for c in children[node]) or 1
    found = set()
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(c for c in ids if talks[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(ids), len(node), parent, len(ids), len(children[node]), below[node][1], below[node][0], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.fixture
def many_blocks(spark):
    """Sorted conversations in more blocks than groups of equal ones."""
    names = {"spark.sql.shuffle.partitions": "9", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_trie_equals_a_plain_one_across_blocks(spark, many_blocks):
    rng = random.Random(5)
    said = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("", "one two  three\n four")]
    talks = {i: tuple(rng.choice(said) for _ in range(rng.randrange(5))) for i in range(150)}
    talks |= {i: (said[0], said[1]) for i in range(200, 330)}  # a third are copies of one conversation
    talks[7] = tuple(said * 40)
    rows = [(c, p, role or None, text or None, 0) for c, turns in talks.items() for p, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, 0) for c in talks] + [(None, 1, "user", "lost", 0)]
    got = prefixes.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_trie(talks)


def test_single_conversation_without_turns_is_the_root(spark):
    rows = prefixes.conversation_trie(spark.createDataFrame([(3, None, None, None, 0)], SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]


def test_no_conversations_have_no_trie(spark):
    assert prefixes.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
