"""Pairs, overlaps, ordered steps and version histories against row-by-row models, with one key far larger than others."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tideline.operators.history import versions
from tideline.operators.intervals import greatest_overlap, opened_and_closed
from tideline.operators.pairs import pair_counts
from tideline.operators.patterns import ordered_steps
from tideline.operators.windows import sliding_counts


@pytest.mark.parametrize("block", [1000, 7])
def test_pairs_of_a_buyer_of_everything(spark, block):
    rng = random.Random(2)
    rows = [(0, f"p{i}") for i in range(60)] + [(u, f"p{rng.randrange(60)}") for u in range(1, 40) for _ in range(6)]
    rows += rows[:5] + [(None, "p1"), (3, None)]
    baskets, want = defaultdict(set), Counter()
    for user, product in rows:
        if user is not None and product is not None:
            baskets[user].add(product)
    for held in baskets.values():
        want.update((a, b) for a in held for b in held if a != b)
    got = pair_counts(spark.createDataFrame(rows, "user int, product string"), "user", "product", "users", block=block).collect()
    assert Counter({(r.product, r.also_product): r.users for r in got}) == want and len(got) == len(want)


@pytest.mark.parametrize("hot_rows", [None, 10])
def test_most_users_online_equals_a_count_for_every_second(spark, hot_rows):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "a", None]), rng.randrange(9), rng.randrange(60), i, rng.random() < 0.6) for i in range(400)]
    open_, covered = {}, defaultdict(Counter)
    for platform, user, at, i, is_open in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2], r[3])):
        if is_open:
            open_.setdefault((platform, user), at)
        elif (platform, user) in open_:
            covered[platform].update(range(open_.pop((platform, user)), at))
    for (platform, _), at in open_.items():
        covered[platform].update(range(at, 100))
    want = {p: max((n, -t) for t, n in times.items()) for p, times in covered.items()}
    events = spark.createDataFrame(rows, "platform string, user int, at bigint, id int, opens boolean")
    steps = opened_and_closed(events, ["platform", "user"], ["at", "id"], F.col("opens"), hot_rows=hot_rows)
    got = greatest_overlap(steps, ["platform"], "at", hot_rows=hot_rows).collect()
    assert {r.platform: (r.most, -r.first) for r in got} == want


def test_interval_that_covers_nothing(spark):
    steps = spark.createDataFrame([("a", 5, 1), ("a", 5, -1)], "k string, at bigint, step int")
    assert [tuple(r) for r in greatest_overlap(steps, ["k"], "at").collect()] == [("a", 0, None)]


def test_steps_count_only_in_their_order(spark):
    rng = random.Random(8)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice("abcx"), rng.randrange(20), i) for i in range(60)]
    want = Counter()
    for user in {r[0] for r in rows}:
        reached = 0
        for _, step, _, _ in sorted((r for r in rows if r[0] == user), key=lambda r: r[2:]):
            if reached < 3 and step == "abc"[reached]:
                reached += 1
                want[user, reached] += 1
    events = spark.createDataFrame(rows, "user int, step string, at int, id int")
    got = ordered_steps(events, ["user"], "step", ["at", "id"], ["a", "b", "c"]).collect()
    assert Counter(map(tuple, got)) == want


@pytest.mark.parametrize("hot_rows", [None, 10])
def test_versions_with_nulls_ties_and_returning_values(spark, hot_rows):
    rng = random.Random(3)
    rows = [(rng.choice([7, 7, 7, 8, None]), rng.randrange(40), i, rng.choice(["x", None]), rng.choice([1, None])) for i in range(200)]
    want = []
    for key in {r[0] for r in rows}:
        starts = []
        for _, at, _, *values in sorted((r for r in rows if r[0] == key), key=lambda r: r[1:3]):
            if not starts or starts[-1][1] != values:
                starts.append((at, values))
        ends = [at for at, _ in starts[1:]] + [None]
        want += [(key, n, *values, at, end) for n, ((at, values), end) in enumerate(zip(starts, ends), 1)]
    got = versions(spark.createDataFrame(rows, "k int, at int, id int, name string, age int"), ["k"], ["at", "id"], ["name", "age"],
                   "at", hot_rows=hot_rows).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_windows_are_summed_from_panes(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), rng.randrange(-50, 50)) for _ in range(200)]
    want = Counter((start, k) for k, t in rows for start in range(-80, 60, 10) if start <= t < start + 30)
    got = sliding_counts(spark.createDataFrame(rows, "k string, t bigint"), ["k"], "t", 30, 10).collect()
    assert Counter({(r.window_start_ms, r.k): r.counts for r in got}) == want
    with pytest.raises(ValueError):
        sliding_counts(spark.createDataFrame(rows, "k string, t bigint"), ["k"], "t", 30, 20)
