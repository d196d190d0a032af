import hashlib
import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tideline.llm.conversations import DoubleArray, prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, path string"


def plain_tree(conversations):
    """Every node by dictionaries, from {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))

    def below(node):
        leaves, saved = not children[node], (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    rows = []
    for node, held in list(members.items()):
        ends = ",".join(map(str, sorted(c for c in held if len(conversations[c]) == len(node))))
        rows.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children[node]),
                     *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def key(row):
    return tuple(-1 if v is None else v for v in row)


def made_up(count):
    """Turns made up for the test: few distinct ones, so that many conversations begin alike or are equal."""
    rng = random.Random(4)
    return {c: [] if c % 17 == 0 else [(rng.choice("ua"), rng.choice(["hi", "yes", "", "né"])) for _ in range(rng.choice([1, 2, 3, 9]))]
            if c % 3 else [("u", "hi")] * (c % 4) for c in range(count)}


def test_tree_equals_a_plain_one_however_it_is_cut(spark):
    conversations = made_up(400)
    rows = [(c, i if i else None, r, t or None, 1, "p") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    expected = sorted(plain_tree(conversations), key=key)
    for most in (1_000_000, 7):
        got = prefix_tree(spark.createDataFrame(rows, SCHEMA), ids, most_turns=most).collect()
        assert sorted(map(tuple, got), key=key) == expected


def test_ties_repeats_nulls_and_empty_tables(spark):
    rows = [(1, 1, "u", "a", 1, ""), (1, 1, "u", "a", 1, ""), (2, None, None, None, 1, ""), (2, 1, "u", "x" * 300_000, 1, ""),
            (None, 1, "u", "a", 1, "")]
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    same = {1: [("u", "a"), ("u", "a")], 2: [("", ""), ("u", "x" * 300_000)]}
    assert sorted(map(tuple, got), key=key) == sorted(plain_tree(same), key=key)
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.sets(st.lists(st.integers(0, 12), max_size=5).map(tuple), min_size=1))
def test_double_array_holds_its_sequences_and_no_others(sequences):
    rows = sorted(sequences)
    lengths = np.array([len(r) for r in rows])
    trie = DoubleArray(np.array([c for r in rows for c in r], np.int64), np.cumsum(lengths) - lengths, lengths)
    prefixes = {r[:d]: None for r in rows for d in range(len(r) + 1)}
    prefixes[()] = 0
    for prefix in sorted(prefixes, key=len):
        for code in range(13):
            state = int(trie.follow(np.array([prefixes[prefix]]), np.array([code]))[0])
            assert (state >= 0) == (prefix + (code,) in prefixes)
            if state >= 0:
                prefixes[prefix + (code,)] = state
    assert len(set(prefixes.values())) == len(prefixes)
