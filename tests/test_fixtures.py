"""Small hand-built inputs with their expected outputs, one per operator."""

from collections import Counter

from pyspark.sql import functions as F

from tideline.functions.text import split_words
from tideline.operators import aggregates, changelog, joins, partitioning, patterns, transforms, windows
from tests.chunks import ChunkPlan
from tideline.operators.ordered import running_sum
from tideline.operators.watermark import arrival_watermark
from tideline.sources.files import collection_source, sequence_source

PLAN = ChunkPlan(2_000_000)


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_map_flat_map_filter(spark):
    nums = collection_source(spark, [(1,), (2,), (3,)], "x long")
    assert sorted(rows(transforms.scale(nums, "x", 10, "y"), "y")) == [(10.0,), (20.0,), (30.0,)]
    lines = collection_source(spark, [(1, "hadoop spark"), (2, "hive mysql"), (3, "hbase kafka")],
                              "line_id long, value string")
    words_ = rows(transforms.explode_words(lines, keep=["line_id"]), "word")
    assert sorted(w for (w,) in words_) == ["hadoop", "hbase", "hive", "kafka", "mysql", "spark"]
    assert sorted(rows(transforms.words_by_partition(lines.repartition(3)), "word")) == sorted(words_)
    short = collection_source(spark, [(1, "hadoop spark"), (2, "hive"), (3, "hbase kafka")],
                              "line_id long, value string")
    assert sorted(rows(transforms.longer_than(short, "value", 5), "line_id")) == [(1,), (3,)]


def test_split_keeps_inner_and_leading_empties(spark):
    df = collection_source(spark, [(1, "a  b "), (2, ""), (3, "  "), (4, " a"), (5, "a\tb")], "i int, s string")
    got = dict(rows(df.select("i", split_words("s").alias("w"))))
    assert got == {1: ["a", "", "b"], 2: [""], 3: [], 4: ["", "a"], 5: ["a\tb"]}


def test_reductions_and_distinct(spark):
    nums = sequence_source(spark, 1, 5)
    assert rows(aggregates.global_reduce(nums, [F.sum("value").alias("s")])) == [(15,)]
    assert rows(aggregates.global_reduce(nums.where("value > 9"), [F.sum("value").alias("s")])) == []
    pairs = collection_source(spark, [("java", 1), ("spark", 2), ("spark", 3), ("java", 4)], "w string, n int")
    assert sorted(rows(aggregates.keyed_sum(pairs, ["w"], "n", "s"))) == [("java", 5), ("spark", 5)]
    dup = collection_source(spark, [("java", 4), ("spark", 2), ("spark", 3), ("java", 4)], "w string, n int")
    kept = rows(aggregates.distinct_by_key(dup, ["w"]))
    assert len(kept) == 2 and ("java", 4) in kept and any(r in kept for r in [("spark", 2), ("spark", 3)])


def test_inner_join_pairs(spark):
    left = collection_source(spark, [("java", 4), ("spark", 2), ("mysql", 3), ("hbase", 4)], "w string, a int")
    right = collection_source(spark, [("java", 1), ("spark", 1), ("hive", 1)], "w string, b int")
    got = sorted(rows(joins.inner_join(left, right, "w"), "w", "a", "b"))
    assert got == [("java", 4, 1), ("spark", 2, 1)]
    assert sorted(rows(joins.inner_join(left, right, "w"), "w")) == [("java",), ("spark",)]


def test_layout_operators_keep_rows(spark):
    seq = sequence_source(spark, 0, 10)
    for df in (partitioning.rebalance(seq, 4), partitioning.hash_partition(seq, ["value"], 4),
               partitioning.partition_index(seq, "task")):
        assert sorted(r[0] for r in df.collect()) == list(range(11))
    placed = partitioning.hash_partition(seq.withColumn("k", F.col("value") % 3), ["k"], 4)
    assert all(len({p for _, p in group}) == 1 for group in
               [[(k, p) for _, k, p in placed.collect() if k == key] for key in range(3)])
    sorted_parts = partitioning.sort_partitions(sequence_source(spark, 1, 5).repartition(3), ["value"])
    by_part = {}
    for v, p in sorted_parts.collect():
        by_part.setdefault(p, []).append(v)
    assert all(vs == sorted(vs) for vs in by_part.values())


def test_union_connect_labels_routes(spark):
    a = collection_source(spark, [("hadoop",), ("spark",), ("hive",), ("hbase",)], "value string")
    b = collection_source(spark, [("hbase",), ("kafka",), ("kudu",), ("storm",)], "value string")
    c = collection_source(spark, [("java",), ("scala",), ("python",), ("go",)], "value string")
    merged = transforms.union_all([a, b, c])
    assert merged.count() == 12 and Counter(r.value for r in merged.collect())["hbase"] == 2
    ints = sequence_source(spark, 1, 4)
    texts = collection_source(spark, [("mysql hive",), ("a",), ("b",), ("c",)], "value string")
    out = transforms.connect(ints, texts, lambda d: d.select(F.col("value").cast("string").alias("value")),
                             lambda d: d)
    assert sorted(r.value for r in out.collect()) == sorted(["1", "2", "3", "4", "mysql hive", "a", "b", "c"])
    pairs = collection_source(spark, [("hdfs", 4), ("hive", 2), ("zookeeper", 3), ("hbase", 4)],
                              "w string, n int")
    labelled = transforms.label_rows(pairs, [("max", F.length("w") > 5), ("min", F.length("w") <= 5)])
    assert [r.w for r in transforms.select_labels(labelled, ["max"]).collect()] == ["zookeeper"]
    assert transforms.select_labels(labelled, ["max", "min"]).count() == 4
    temps = collection_source(spark, [(1, -5.0), (2, 0.0), (3, 10.0), (4, 32.0)], "i int, temperature double")
    routed = dict((i, (r, m)) for i, r, m in rows(transforms.temperature_routes(temps), "i", "route", "message"))
    assert routed == {1: ("negative", " le one =  -5.0"), 2: ("main", None), 3: ("low", None), 4: ("main", None)}


def test_running_sum_per_key(spark):
    df = collection_source(spark, [("spark", 4, 1), ("spark", 2, 2), ("spark", 3, 3), ("hbase", 4, 4)],
                           "w string, n long, seq long")
    got = rows(running_sum(df, ["w"], ["seq"], PLAN.of_millis("seq"), "n", out="total"), "seq", "total")
    assert sorted(got) == [(1, 4), (2, 6), (3, 9), (4, 4)]


def _times(spark, ts, key="a"):
    return collection_source(spark, [(key, t, i) for i, t in enumerate(ts)], "word string, event_ms long, seq long")


def test_tumbling_and_sliding_sets(spark):
    df = _times(spark, [1000, 1999, 1999, 2000, 4000])
    tumbling = windows.event_window_sets(df, ["word"], "event_ms", 2000, watermark=None)
    got = sorted((r.s, r.ts_set) for r in tumbling.select(F.unix_millis("window_start").alias("s"), "ts_set")
                 .collect())
    assert got == [(0, [1000, 1999]), (2000, [2000]), (4000, [4000])]
    sliding = windows.event_window_sets(df, ["word"], "event_ms", 4000, 2000, watermark=None)
    got = sorted((r.s, r.ts_set) for r in sliding.select(F.unix_millis("window_start").alias("s"), "ts_set")
                 .collect())
    assert got == [(-2000, [1000, 1999]), (0, [1000, 1999, 2000]), (2000, [2000, 4000]), (4000, [4000])]


def test_sessions_merge_rows_exactly_one_gap_apart(spark):
    df = _times(spark, [1000, 3000, 5001])
    out = windows.sessions(df, ["word"], "event_ms", "seq", 2000, PLAN.of_millis("event_ms"),
                           [F.count(F.lit(1)).alias("n")])
    got = sorted(rows(out.select(F.unix_millis("session_start"), F.unix_millis("session_end"), "n")))
    assert got == [(1000, 5000, 2), (5001, 7001, 1)]


def test_count_windows(spark):
    df = collection_source(spark, [("k", i, i) for i in range(1, 6)], "w string, v long, seq long")
    tumbling = windows.count_tumbling(df, ["w"], ["seq"], PLAN.of_millis("seq"), 2, value="v")
    assert sorted(rows(tumbling, "block", "counts")) == [(1, 3), (2, 7)]
    df9 = collection_source(spark, [("k", i, i) for i in range(1, 10)], "w string, v long, seq long")
    sliding = windows.count_sliding(df9, ["w"], ["seq"], ChunkPlan(3000).of_millis("seq"), 5, 2, value="v")
    assert sorted(rows(sliding, "firing", "counts")) == [(1, 3), (2, 10), (3, 20), (4, 30)]


def test_allowed_lateness_replay(spark):
    df = _times(spark, [1000, 3998, 1200, 3999, 1500, 6999, 1600])
    marked = arrival_watermark(df, "event_ms", ["seq"], PLAN.of_millis("seq"), 2000)
    out = windows.lateness_firings(marked, ["word"], "event_ms", ["seq"], 2000, 3000)
    first = sorted((r.firing, r.is_late, r.ts_set) for r in out.where(F.unix_millis("window_start") == 0)
                   .collect())
    assert first == [(1, False, [1000, 1200]), (2, True, [1000, 1200, 1500])]


def test_login_window_count_and_patterns(spark):
    logins = collection_source(spark, [("web", "LOGIN", 1000), ("web", "LOGIN", 1999), ("web", "LOGIN", 2000),
                                       ("web", "LOGOUT", 1500)], "platform string, status string, ms long")
    counted = windows.event_window_agg(logins.where(F.col("status") == "LOGIN"), ["platform"], "ms", 2000,
                                       [F.count(F.lit(1)).alias("n")], watermark=None)
    assert sorted(rows(counted.select(F.unix_millis("window_start"), "n"))) == [(0, 2), (2000, 1)]
    fails = collection_source(spark, [("u1", 0, 1), ("u2", 5000, 2), ("u1", 10000, 3)],
                              "uid string, ms long, id long")
    keyed = patterns.followed_by_any(fails, fails, ["uid"], "ms", "id", 10000, [], [])
    assert keyed.count() == 0
    unkeyed = patterns.followed_by_any(fails, fails, [], "ms", "id", 10000, [], [])
    assert sorted(rows(unkeyed, "a_ms", "b_ms")) == [(0, 5000), (5000, 10000)]
    events = collection_source(spark, [("1", 1558430842, 1, "fail"), ("1", 1558430843, 2, "success"),
                                       ("1", 1558430844, 3, "fail"), ("2", 1558430845, 4, "success"),
                                       ("1", 1558430846, 5, "fail")], "uid string, t long, id long, kind string")
    f = events.where(F.col("kind") == "fail")
    pairs = patterns.followed_by_any(f, f, ["uid"], "t", "id", 10, [], [])
    assert sorted(rows(pairs, "a_t", "b_t")) == [(1558430842, 1558430844), (1558430842, 1558430846),
                                                 (1558430844, 1558430846)]


def test_retract_changelog(spark):
    df = collection_source(spark, [(1, "a", 1), (2, "a", 2)], "seq long, w string, counts long")
    got = sorted(rows(changelog.retract_running(df, "counts", ["seq"], ["w"]), "seq", "is_add", "w", "counts"))
    assert got == [(1, True, "a", 1), (2, False, "a", 1), (2, True, "a", 2)]


def test_pairwise_reduce_combines_per_partition(spark):
    nums = sequence_source(spark, 1, 5).repartition(3)
    assert rows(aggregates.reduce_pairwise(nums, [], "value", lambda a, b: a + b, "bigint")) == [(15,)]
    assert rows(aggregates.reduce_pairwise(nums.where("value > 9"), [], "value", lambda a, b: a + b,
                                           "bigint")) == []
    pairs = collection_source(spark, [("java", 1), ("spark", 2), ("spark", 3), ("java", 4), (None, 7)] * 20,
                              "w string, n long").repartition(4)
    got = sorted(rows(aggregates.reduce_pairwise(pairs, ["w"], "n", max, "bigint")), key=repr)
    assert got == sorted([("java", 4), ("spark", 3), (None, 7)], key=repr)


def test_lateness_with_a_null_key(spark):
    df = collection_source(spark, [(None, t, i) for i, t in enumerate([1000, 3998, 1200, 3999, 1500, 6999, 1600])],
                           "word string, event_ms long, seq long")
    marked = arrival_watermark(df, "event_ms", ["seq"], PLAN.of_millis("seq"), 2000)
    out = windows.lateness_firings(marked, ["word"], "event_ms", ["seq"], 2000, 3000)
    first = sorted((r.firing, r.is_late, r.ts_set) for r in out.where(F.unix_millis("window_start") == 0)
                   .collect())
    assert first == [(1, False, [1000, 1200]), (2, True, [1000, 1200, 1500])]


def test_window_reduce_by_fold_and_by_aggregate_agree(spark):
    import datetime as dt

    epoch = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    df = collection_source(spark, [("a", epoch + dt.timedelta(seconds=s), 1) for s in (0, 1, 4, 5, 6, 11)],
                           "word string, clock timestamp, n long")
    folded = windows.window_reduce(df, ["word"], "clock", "5 seconds", "n", lambda x, y: x + y,
                                   F.lit(0).cast("bigint"))
    summed = windows.window_reduce(df, ["word"], "clock", "5 seconds", "n", aggregate=F.sum)
    assert sorted(rows(folded, "counts")) == sorted(rows(summed, "counts")) == [(1,), (2,), (3,)]


def test_pairwise_reduce_matches_built_in_sum_on_the_feed(spark, data_root):
    import os

    from tideline.plans.sensors import sensor_feed_validate

    readings = sensor_feed_validate(spark, os.path.join(data_root, "sf0.01")).repartition(16)
    custom = dict(rows(aggregates.reduce_pairwise(readings, ["sensor_id"], "temperature", lambda a, b: a + b,
                                                  "double")))
    built_in = dict(rows(aggregates.keyed_sum(readings, ["sensor_id"], "temperature", "t")))
    assert custom.keys() == built_in.keys()
    assert all(abs(custom[k] - built_in[k]) <= 1e-6 * max(1.0, abs(built_in[k])) for k in built_in)
