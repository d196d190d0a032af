"""Linked groups, gap filling, grades and functions over whole groups, on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tideline.operators.aggregates import process_group
from tideline.operators.groups import grouped_by_shared
from tideline.operators.ordered import count_below, cut_hot_keys, last_known, running_count
from tideline.operators.series import regular_series
from tideline.operators.windows import window_process_batches


def test_long_chains_and_lone_members(spark):
    # a0-a1-a2-...-a99 are linked in one chain, in no helpful order; "z" shares nothing and "n" has no address.
    names = [f"a{i:02}" for i in range(100)]
    random.Random(2).shuffle(names)
    rows = [(name, f"ip{i + step}") for i, name in enumerate(names) for step in (0, 1)]
    rows += [("z", "own"), ("z", "own"), ("n", None), (None, "own")]
    got = grouped_by_shared(spark.createDataFrame(rows, "uid string, ip string"), "uid", "ip").collect()
    assert sorted(map(tuple, got)) == [(f"a{i:02}", "a00", 100) for i in range(100)] + [("n", "n", 1), ("z", "z", 1)]


def test_nobody_is_linked_in_an_empty_table(spark):
    assert grouped_by_shared(spark.createDataFrame([], "uid string, ip string"), "uid", "ip").collect() == []


@pytest.mark.parametrize("hot_rows", [10, 1000])
def test_last_known_value_equals_a_loop(spark, hot_rows):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "a", "b", None]), i, rng.choice(["x", "y", None, None, None])) for i in range(300)]
    known, want = {}, []
    for key, at, value in rows:
        known[key] = value or known.get(key)
        want.append((at, known[key]))
    df, chunk = cut_hot_keys(spark.createDataFrame(rows, "k string, at int, v string"), ["k"], ["at"], hot_rows)
    assert (chunk is None) == (hot_rows == 1000)
    got = last_known(df, ["k"], ["at"], chunk, "v").select("at", "last_known").collect()
    assert sorted(map(tuple, got)) == want


def test_hot_keys_are_never_shuffled_by_key_alone(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(-1).alias("k"), F.col("id").alias("at"))
    df, chunk = cut_hot_keys(rows, ["k"], ["at"], 100)
    tasks = df.where("k = -1").select(chunk.alias("c")).distinct().count()
    assert tasks > 1 and df.where("k >= 0").select(chunk.alias("c")).distinct().count() == 1
    assert sorted(r.n for r in running_count(df, ["k"], ["at"], chunk).where("k = -1").collect()) == list(range(1, 1334))


def test_smaller_values_are_counted(spark):
    values = [random.Random(6).randrange(20) for _ in range(200)]
    got = count_below(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect()
    assert sorted(map(tuple, got)) == sorted((v, sum(w < v for w in values)) for v in values)


def test_gaps_are_filled_up_to_the_limit(spark):
    rows = [("a", 5, 1, 1.0), ("a", 7, 2, 2.0), ("a", 7, 3, 3.0), ("a", 37, 4, 4.0), ("a", 68, 5, 5.0), (None, -1, 6, 6.0)]
    got = regular_series(spark.createDataFrame(rows, "k string, at bigint, id int, v double"), ["k"], "at", "id", "v", 10, 30, 100)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        ("a", 0, 3.0, 3), ("a", 10, 3.0, 0), ("a", 20, 3.0, 0), ("a", 30, 4.0, 1), ("a", 60, 5.0, 1), (None, -10, 6.0, 1)], key=repr)


def test_a_function_sees_its_whole_group(spark):
    rows = spark.range(50_000).select((F.col("id") % 3).alias("k"), "id").union(spark.sql("SELECT null, 7L"))

    def spread(batches):
        seen = [v for batch in batches for v in batch.column("id").to_pylist()]
        return [max(seen) - min(seen), None]

    got = process_group(rows, ["k"], spread, "width bigint, note string").collect()
    assert sorted(map(tuple, got), key=repr) == [(0, 49998, None), (1, 49998, None), (2, 49995, None), (None, 0, None)]


def test_a_function_sees_its_whole_window(spark):
    rows = spark.range(40).select(F.timestamp_seconds(F.col("id")).alias("at"), (F.col("id") % 2).alias("k"), "id")
    got = window_process_batches(rows, ["k"], "at", "20 seconds", lambda batches: [sum(sum(b["id"].to_pylist()) for b in batches)], "total bigint")
    assert sorted((r.k, r.total) for r in got.select("k", "total").collect()) == [(0, 90), (0, 290), (1, 100), (1, 300)]
    assert got.where("window_end = window_start + interval 20 seconds").count() == 4
