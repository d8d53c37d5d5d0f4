"""The sharded double-array trie against a plain dictionary, on made-up conversations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cellcast.llm.conversation_trie import DoubleArray, conversation_nodes
from plain_trie import plain_nodes

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, path string, node int, n int"


def made_up() -> list[tuple[int, list[tuple[str | None, str | None]] | None]]:
    pick = random.Random(3)
    turn = lambda: (pick.choice(["user", "assistant"]), pick.choice(["hi", "ja,", "", "é" * 7, "thanks\n", "漢字 ok"]))
    rows = [(k, [turn() for _ in range(pick.randint(0, 7))]) for k in range(400)]
    common = [("user", "hello"), ("assistant", "hello, how can I help?")]
    rows += [(1000 + k, list(common)) for k in range(300)]
    rows += [(2000 + k, [*common, turn(), turn()]) for k in range(200)]
    rows += [(5000, [turn() for _ in range(300)]), (-7, [(None, "x"), ("user", None)]), (9, None), (10, [])]
    return rows


def found(frame) -> dict:
    rows = frame.collect()
    out = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("shard_turns", [1, 40, 250_000])
def test_nodes_equal_a_plain_trie(spark, shard_turns):
    rows = made_up()
    frame = spark.createDataFrame([(conv_id, turns, "x", 1, 2) for conv_id, turns in [*rows, (None, [("user", "lost")])]], SCHEMA)
    plain = [(conv_id, [(role or "", text or "") for role, text in turns or []]) for conv_id, turns in rows]
    assert found(conversation_nodes(frame.repartition(5), shard_turns)) == plain_nodes(plain)


def test_no_conversations_have_no_nodes(spark):
    assert not conversation_nodes(spark.createDataFrame([], SCHEMA)).collect()


def test_turnless_conversations_have_a_root(spark):
    frame = spark.createDataFrame([(4, [], "", 0, 0), (3, None, "", 0, 0)], SCHEMA)
    assert found(conversation_nodes(frame)) == plain_nodes([(4, []), (3, [])])


def test_double_array_holds_exactly_what_was_inserted():
    pick, trie = np.random.default_rng(1), DoubleArray(4)
    level, known = np.zeros(1, np.int64), {}
    for _ in range(5):
        pairs = np.unique(np.stack((pick.choice(level, 400), pick.integers(0, 500, 400))), axis=1)
        trie.insert(*pairs)
        level = trie.step(*pairs)
        assert (level > 0).all() and len(set(level.tolist())) == len(level)
        known |= dict(zip(zip(*pairs.tolist()), level.tolist()))
    nodes = np.array([0, *known.values()])
    for code in range(500):
        children = trie.step(nodes, np.full(len(nodes), code))
        assert children.tolist() == [known.get((node, code), -1) for node in nodes.tolist()]
