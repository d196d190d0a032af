import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideline.functions.text import double_text
from tideline.streaming.keyed import KeyedProcessor, keyed_process
from tideline.streaming.processors import CountWindow, FirstSeen, JumpAlert, RiseAlert, RunningCount

ROWS = [("a", 1, 5.0), ("a", 2, 30.0), (None, 3, 1.0), (None, 4, 2.0), (None, 5, 3.0)]


@pytest.fixture(scope="module")
def rows(spark):
    return (spark.createDataFrame(ROWS, "k string, n int, v double").withColumn("at", F.timestamp_seconds(F.col("n") * 2)))


@pytest.mark.parametrize("processor,schema,want", [
    (RunningCount(["n"]), "n int, count int", [(1, 1), (2, 2), (3, 1), (4, 2), (5, 3)]),
    (CountWindow(2, 2), "k string, firing int, total smallint", [("a", 1, 2), (None, 1, 2)]),
    (FirstSeen(["n"]), "k string, n bigint", [("a", 1), (None, 3)]),
    (JumpAlert("v", ["k", "n"]), "k string, n int, previous float", [("a", 2, 5.0)]),
    (RiseAlert("v", 1_000_000), "k string, at_us bigint", [("a", 5_000_000), (None, 9_000_000), (None, 11_000_000)]),
], ids=lambda p: type(p).__name__)
def test_processors_give_the_types_they_declare(rows, processor, schema, want):
    got = keyed_process(rows, ["k"], ["n"], processor, schema, clock="at").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_times_and_nulls_as_output(rows):
    class Latest(KeyedProcessor):
        def process(self, key, row, state, timers):
            return [(row["at"], None if row["n"] % 2 else row["n"], None)]

    got = keyed_process(rows, ["k"], ["n"], Latest(), "at timestamp, n int, nothing string").collect()
    assert {(r.at, r.n, r.nothing) for r in got} == {(r.at, None if r.n % 2 else r.n, None) for r in rows.collect()}
    assert isinstance(got[0].at, dt.datetime)


def test_very_small_numbers_are_written_without_an_exponent(spark):
    values = [-2.5e-18, 1e-20, -5.0, 1.25e-7, 0.0012345678901234567, 3.0e-300]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text("v").alias("t")).collect()
    assert [r.t for r in got][:4] == ["-0.0000000000000000025", "0.00000000000000000001", "-5.0", "0.000000125"]
    assert all(float(r.t) == r.v and "E" not in r.t for r in got)
