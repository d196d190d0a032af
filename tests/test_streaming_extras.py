import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from tests.streaming_inputs import split_by_arrival
from tideline.operators.parsing import parse_delimited
from tideline.plans import words
from tideline.sources.custom import register_sources


def test_cycling_source_replays_one_to_ten(spark, scratch_dir):
    register_sources(spark)
    stream = spark.readStream.format("cycling_numbers").option("rowsPerBatch", "7").load()
    query = (stream.writeStream.format("memory").queryName("cycling").option(
        "checkpointLocation", os.path.join(scratch_dir, "ckpt")).trigger(processingTime="100 milliseconds").start())
    try:
        while spark.sql("select count(*) from cycling").first()[0] < 25:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    got = sorted((r.position, r.value) for r in spark.sql("select * from cycling").collect())
    assert all(v == str(p % 10 + 1) for p, v in got) and [p for p, _ in got] == list(range(len(got)))


def _closing_row(source: str, inbox: str, **changed) -> None:
    """Add one more file whose row, made up for the test, lies days ahead, so that it closes all windows."""
    row = pq.read_table(source).slice(0, 1)
    for name, value in changed.items():
        row = row.set_column(row.column_names.index(name), name, pa.array([value], row.schema.field(name).type))
    pq.write_table(row, os.path.join(inbox, "part-9999.parquet"))


def test_parse_delimited_types_fields(spark):
    # Made-up lines: one well formed, one with a non-number, one too short.
    df = spark.createDataFrame([(" a |1| 2.5 |x",), ("b|x|1",), ("c|2",)], "line string")
    got = parse_delimited(df, "line", "name string, n int, v double", "|", trim=True).collect()
    assert [(r.name, r.n, r.v, r.valid) for r in got] == [("a", 1, 2.5, True), (None, None, None, False),
                                                          (None, None, None, False)]


def test_words_are_counted_by_the_time_they_entered(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.01", "text_lines.parquet")
    split_by_arrival(source, os.path.join(scratch_dir, "text_lines.parquet"), ["arrived_at", "line_id"], 6)
    counts = words.ingestion_time_word_sums(spark, scratch_dir, "100 milliseconds", files_per_batch=1).collect()
    assert len({r.window_start for r in counts}) > 1
    totals = Counter()
    for r in counts:
        totals[r.word] += r.counts
    assert totals == {r.word: r.counts for r in words.batch_word_count(spark, os.path.join(data_root, "sf0.01")).collect()}


def test_console_tap_labels_rows(spark, capsys):
    from tideline.sinks.console import labelled, tap

    df = spark.createDataFrame([("a", 1)], "w string, n int")
    assert labelled(df, "in").columns == ["label", "w", "n"]
    assert tap(df, "in") is df
    assert "in" in capsys.readouterr().out
