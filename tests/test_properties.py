"""Operators against row-by-row models on random small inputs with hot keys, ties and odd values."""

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.models import (count_windows_model, jump_alerts_model, lateness_model, pairs_model,
                          rise_alerts_model)
from tideline.operators import alerts, patterns, windows
from tests.chunks import ChunkPlan
from tideline.operators.watermark import arrival_watermark

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck),
                    phases=[Phase.explicit, Phase.reuse, Phase.generate])
KEYS = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
PLAN = ChunkPlan(width_us=3_000, rows_per_chunk=4)


def _ordered(draw_rows):
    return [(k, i, v) for i, (k, v) in enumerate(draw_rows)]


@SETTINGS
@given(st.lists(st.tuples(KEYS, st.integers(-3, 9)), min_size=1, max_size=40),
       st.sampled_from([(2, 2), (5, 2), (3, 1), (4, 3)]))
def test_count_windows_match_model(spark, data, shape):
    size, slide = shape
    rows = _ordered(data)
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    out = windows.count_sliding(df, ["k"], ["seq"], PLAN.of_millis("seq"), size, slide, value="v",
                                hot_rows=PLAN.hot_rows)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(count_windows_model(rows, size, slide), key=repr)
    plain = windows.count_sliding(df, ["k"], ["seq"], None, size, slide, value="v")
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(count_windows_model(rows, size, slide), key=repr)
    if slide == size:
        tumbling = windows.count_tumbling(df, ["k"], ["seq"], PLAN.of_millis("seq"), size, value="v",
                                          hot_rows=PLAN.hot_rows)
        assert sorted(map(tuple, tumbling.collect()), key=repr) == \
            sorted(count_windows_model(rows, size, slide), key=repr)


@SETTINGS
@given(st.lists(st.tuples(KEYS, st.sampled_from([0.0, -20.0, 5.0, 15.0, 30.5, 11.0, -0.5])), min_size=1,
                max_size=40))
def test_jump_alerts_match_model(spark, data):
    rows = _ordered(data)
    df = spark.createDataFrame(rows, "k string, seq long, v double")
    for chunk, hot in ((PLAN.of_millis("seq"), PLAN.hot_rows), (None, None)):
        out = alerts.jump_alerts(df, ["k"], ["seq"], chunk, "v", hot_rows=hot)
        got = sorted((r.seq, r.v, r.previous) for r in out.collect())
        assert got == jump_alerts_model(rows)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "x"]), st.sampled_from([0, 200, 900, 1000, 1700]),
                          st.sampled_from([0.0, 1.0, 2.0, 3.0, 5.0, -1.0])), min_size=1, max_size=40))
def test_rise_alerts_match_model(spark, data):
    clock, rows = 0, []
    for i, (k, step, v) in enumerate(data):
        clock += step
        rows.append((k, clock, i, v))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(k, epoch + dt.timedelta(milliseconds=c), o, v) for k, c, o, v in rows],
                               "k string, clock timestamp, seq long, v double")
    out = alerts.rise_alerts(df, ["k"], ["clock", "seq"], ChunkPlan(1_500_000).of_timestamp("clock"), "v",
                             clock="clock", hot_rows=6)
    got = sorted((r.k, r.us // 1000) for r in out.select("k", F.unix_micros("alert_at").alias("us")).collect())
    assert got == rise_alerts_model(rows, 1000)
    plain = alerts.rise_alerts(df, ["k"], ["clock", "seq"], None, "v", clock="clock")
    got = sorted((r.k, r.us // 1000) for r in plain.select("k", F.unix_micros("alert_at").alias("us")).collect())
    assert got == rise_alerts_model(rows, 1000)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["w", "w", "v"]), st.integers(0, 12_000)), min_size=1, max_size=40))
def test_lateness_firings_match_model(spark, data):
    rows = [(k, t, i) for i, (k, t) in enumerate(data)]
    df = spark.createDataFrame(rows, "word string, event_ms long, seq long")
    want = lateness_model([(k, t) for k, t, _ in rows], 2000, 2000, 3000)
    for chunk in (PLAN.of_millis("seq"), None):
        marked = arrival_watermark(df, "event_ms", ["seq"], chunk, 2000)
        out = windows.lateness_firings(marked, ["word"], "event_ms", ["seq"], 2000, 3000)
        got = sorted((r.word, r.s, r.firing, r.is_late, tuple(r.ts_set)) for r in out.select(
            "word", F.unix_millis("window_start").alias("s"), "firing", "is_late", "ts_set").collect())
        assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u", "u", "u", "q"]), st.integers(0, 40)), min_size=1, max_size=30),
       st.booleans())
def test_pattern_pairs_match_brute_force(spark, data, keyed):
    rows = [(k, t * 1000, i) for i, (k, t) in enumerate(data)]
    df = spark.createDataFrame(rows, "uid string, ms long, id long")
    keys = ["uid"] if keyed else []
    out = patterns.followed_by_any(df, df, keys, "ms", "id", 10_000, [], [])
    got = sorted((r.a_id, r.b_id) for r in out.collect())
    model_rows = rows if keyed else [("all", t, i) for _, t, i in rows]
    assert got == pairs_model(model_rows, 10_000)


@SETTINGS
@given(st.lists(st.tuples(KEYS, st.integers(0, 60).map(lambda s: s * 500)), min_size=1, max_size=40))
def test_sessions_match_model(spark, data):
    from tests.models import sessions_model

    rows = [(k, t, i) for i, (k, t) in enumerate(data)]
    df = spark.createDataFrame(rows, "k string, ms long, id long")
    want = sessions_model(rows, 2000)
    variants = ((PLAN.of_millis("ms"), PLAN.hot_rows), (ChunkPlan(2_000_000).of_millis("ms"), None), (None, None))
    for chunk, hot in variants:
        out = windows.sessions(df, ["k"], "ms", "id", 2000, chunk, [F.count(F.lit(1)).alias("n")], hot_rows=hot)
        got = sorted((tuple(r) for r in out.select(
            "k", F.unix_millis("session_start"), F.unix_millis("session_end"), "n").collect()), key=repr)
        assert got == want
