"""Physical plans: no cartesian products or nested-loop joins, and Python only where a job asks for user code."""

import os

import pytest

from tideline.plans import logins, roster, sensors, shop, timed_words, words

JOBS = [
    words.batch_word_count, words.flat_map_words, words.map_partition_words, words.filter_long_lines,
    words.reduce_group_tokens, words.stream_word_count, words.word_count_changelog, words.word_count_hash_upsert,
    words.count_tumbling_word_sums, words.count_sliding_word_sums, words.proc_tumbling_word_sums,
    words.proc_sliding_word_sums, words.incremental_window_word_count, words.window_process_word_count,
    words.ingestion_time_stamp, words.ingestion_time_word_sums, words.union_feeds, words.connect_co_flat_map,
    timed_words.word_feed_validate, timed_words.word_feed_quarantine, timed_words.running_word_sum,
    timed_words.split_select_labels, timed_words.stream_distinct_words, timed_words.word_event_tumbling_sets,
    timed_words.word_event_sliding_sets, timed_words.word_event_sessions, timed_words.word_lateness_firings,
    sensors.sensor_feed_validate, sensors.sensor_feed_quarantine, sensors.feed_redelivery_dedupe,
    sensors.map_project, sensors.global_sum_reduce, sensors.sort_partition, sensors.rebalance_rows,
    sensors.hash_partition_rows, sensors.partition_index_tag, sensors.sensor_jump_alert, sensors.sensor_rise_alert,
    sensors.sensor_side_routes, sensors.sensor_event_window_sums, sensors.keyed_process_function,
    logins.distinct_by_key, logins.login_event_tumble_counts, logins.login_proc_tumble_counts,
    logins.login_fail_warnings, logins.login_platform_changelog,
    shop.goods_category_counts, shop.brand_price_sum, shop.browse_log_validate, shop.browse_log_quarantine,
    shop.browse_event_epoch, shop.inner_join_browse_goods, shop.browse_category_revenue, shop.browse_user_sessions,
    shop.category_distinct_changelog, shop.hash_field_upsert,
    roster.roster_csv_scan, roster.roster_quarantine, roster.student_age_filter,
]

# Jobs whose purpose is to run user code in Python (on Arrow batches).
PYTHON_JOBS = {"map_partition_words", "keyed_process_function", "reduce_group_tokens"}
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsIn", "MapInArrow", "MapInPandas",
                "FlatMapCoGroupsIn", "AggregateInPandas", "WindowInPandas")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    has_python = any(node in plan for node in PYTHON_NODES)
    assert has_python == (job.__name__ in PYTHON_JOBS)
