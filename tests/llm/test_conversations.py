"""The tree of shared openings against a plain dictionary of prefixes. All turns here are made up for the test."""

import hashlib
import random
import re

import numpy as np
import pytest

from shoplens.llm.conversations import prefix_tree, turn_lists
from shoplens.llm.parentheses import BLOCK, excess, find_close


def plain_tree(conversations):
    """Node rows by (conv_id, depth) from ``{conv_id: [(role, text), ...]}``."""
    members, ends, children = {}, {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
            if d:
                children.setdefault(tuple(turns[: d - 1]), set()).add(turns[d - 1])
        ends.setdefault(tuple(turns), []).append(conv)
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for path, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(convs) - 1) * words
    return {
        (min(convs), len(path)): (
            min(members[path[:-1]]) if path else None, len(convs), len(children.get(path, ())), leaves[path], saved[path],
            hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest(),
        )
        for path, convs in members.items()
    }


def check(spark, conversations, extra=(), **options):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, *extra], "conv_id long, turn long, role string, text string")
    found = prefix_tree(turn_lists(table), **options).collect()
    assert len({(r["conv_id"], r["depth"]) for r in found}) == len(found)
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found} == plain_tree(conversations)


@pytest.mark.parametrize("piece_size", [1, 40, 1 << 18])
def test_tree_equals_plain_prefixes(spark, piece_size):
    """Random conversations over few turns, half of them copies of one; pieces of any size give the same tree."""
    rng = random.Random(3)
    turns = [("user", "hello there"), ("user", "hello"), ("assistant", "one  two\tthree"), ("", ""), ("user", "é é x")]
    conversations = {i: [rng.choice(turns) for _ in range(rng.randint(1, 6))] for i in range(900)}
    conversations |= {i: [turns[0], turns[2], turns[1]] for i in range(900, 1800)}
    conversations[5000] = [turns[i % 3] for i in range(700)]
    conversations[5001] = conversations[5000][:650] + [turns[4]] * 3
    with_small_batches = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(with_small_batches)
    spark.conf.set(with_small_batches, "7" if piece_size < 100 else before)
    try:
        check(spark, conversations, piece_size=piece_size)
    finally:
        spark.conf.set(with_small_batches, before)


def test_nulls_and_ties(spark):
    """A null turn number comes first, null role and text are empty, rows without an id are left out."""
    table = spark.createDataFrame(
        [(1, 0, "user", "b"), (1, None, None, None), (2, 5, "", ""), (2, 6, "user", "b"), (2, 6, "user", "b"), (None, 0, "user", "x")],
        "conv_id long, turn long, role string, text string",
    )
    found = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_tree(turn_lists(table)).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}


def test_turnless_and_no_conversations(spark):
    lists = spark.createDataFrame([(3, []), (4, [])], "conv_id long, turns array<string>")
    (root,) = prefix_tree(lists).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())
    assert prefix_tree(lists.limit(0)).collect() == []


def test_extra_columns_are_ignored(spark):
    table = spark.createDataFrame([(1, 0, "user", "b", "x", 7)], "conv_id long, turn long, role string, text string, node string, n long")
    assert prefix_tree(turn_lists(table)).count() == 2


def test_find_close_in_deep_and_wide_trees():
    rng = np.random.default_rng(2)
    for text in ["(" * 5 * BLOCK + ")" * 5 * BLOCK, "(" + "()" * 7 * BLOCK + ")", "()"]:
        signs = np.array([1 if c == "(" else -1 for c in text])
        check_close(signs)
    for _ in range(20):
        signs, level = [], 0
        while len(signs) < 1500 or level:
            signs.append(1 if level == 0 or (len(signs) < 1500 and rng.random() < 0.52) else -1)
            level += signs[-1]
        check_close(np.array([1, *signs, -1]))


def check_close(signs):
    stack, expected = [], {}
    for i, sign in enumerate(signs):
        if sign > 0:
            stack.append(i)
        else:
            expected[stack.pop()] = i
    opens = np.flatnonzero(signs > 0)
    assert dict(zip(opens, find_close(excess(signs), opens))) == expected
