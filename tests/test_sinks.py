import os
from collections import Counter

import pytest

from tests.fakes import FileConnection, FileHashClient, read_jsonl
from tests.streaming_inputs import split_by_arrival
from tideline.operators.transforms import temperature_routes
from tideline.plans import shop, words
from tideline.sinks.files import write_text_lines
from tideline.sinks.hashes import last_writes, stream_hash_upserts, write_hashes
from tideline.sinks.jdbc import write_partitions
from tideline.sinks.kafka import as_messages
from tideline.sources.files import text_scan
from tideline.sources.tables import SCHEMAS, read_table


def test_partition_writer_opens_one_connection_per_partition(spark, data_root, scratch_dir):
    persons = read_table(spark, os.path.join(data_root, "odd"), "person_rows").select("id", "name", "age")
    parts = persons.repartition(4)
    folder = scratch_dir
    write_partitions(parts, lambda: FileConnection(folder), "person", batch_rows=7)
    written = read_jsonl(folder, "conn-")
    conns = [n for n in os.listdir(folder) if n.startswith("conn-")]
    assert len(conns) == 4
    got = Counter((r["id"], r["name"], r["age"]) for r in written)
    assert got == Counter(tuple(r) for r in persons.collect()) and all(r["table"] == "person" for r in written)


def test_hash_writes_keep_the_last_value_and_survive_replay(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    expected = {(r.hash_name, r.field): r.value for r in shop.hash_field_upsert(spark, data_dir).collect()}
    updates = read_table(spark, data_dir, "kv_updates")
    folder = scratch_dir
    for attempt in range(2):
        write_hashes(last_writes(updates, "hash_name", "field", "value", "update_id"),
                     lambda: FileHashClient(folder, f"t{attempt}"))
    state = {}
    for h, k, v in read_jsonl(folder, "hset-"):
        state[(h, k)] = v
    assert state == expected


def test_hash_upserts_from_a_stream(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    inbox = os.path.join(scratch_dir, "in")
    split_by_arrival(os.path.join(data_dir, "kv_updates.parquet"), inbox, ["update_id"], 3)
    stream = spark.readStream.schema(SCHEMAS["kv_updates"]).option("maxFilesPerTrigger", "1").parquet(inbox)
    logs = os.path.join(scratch_dir, "logs")
    os.makedirs(logs)
    counter = {"n": 0}

    def connect():
        counter["n"] += 1
        return FileHashClient(logs, "s")

    stream_hash_upserts(stream, connect, os.path.join(scratch_dir, "ckpt"), order_by="update_id")
    state = {}
    for name in sorted(os.listdir(logs), key=lambda n: os.path.getmtime(os.path.join(logs, n))):
        for h, k, v in read_jsonl(logs, name):
            state[(h, k)] = v
    expected = {(r.hash_name, r.field): r.value for r in shop.hash_field_upsert(spark, data_dir).collect()}
    assert state == expected


def test_text_folder_round_trip_and_refusal_to_overwrite(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    lines = read_table(spark, data_dir, "text_lines").select("value")
    folder = os.path.join(scratch_dir, "lines")
    back = words.text_folder_write(spark, data_dir, folder)
    assert Counter(r.value for r in back.collect()) == Counter(r.value for r in lines.collect())
    with pytest.raises(Exception):
        write_text_lines(lines, folder)


def test_word_count_files_writes_tuples(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    # Made-up lines, with a doubled space, an empty line and a blank line.
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("hadoop spark\nspark  hive\n\n  \n")
    out = os.path.join(scratch_dir, "counts")
    counts = words.word_count_files(spark, src, out)
    assert {(r.word, r.counts) for r in counts.collect()} == {("hadoop", 1), ("spark", 2), ("", 2), ("hive", 1)}
    assert sorted(r.value for r in text_scan(spark, out).collect()) == ["(,2)", "(hadoop,1)", "(hive,1)",
                                                                       "(spark,2)"]


def test_messages_are_unkeyed_utf8(spark):
    df = spark.createDataFrame([("straße",), ("",)], "value string")
    rows = as_messages(df).collect()
    assert [bytes(r.value).decode("utf-8") for r in rows] == ["straße", ""] and as_messages(df).columns == ["value"]


def test_sensor_validation_writes_both_tables_once(spark, data_root, scratch_dir):
    from tideline.plans import sensors

    data_dir = os.path.join(data_root, "odd")
    valid_path, bad_path = os.path.join(scratch_dir, "valid"), os.path.join(scratch_dir, "quarantine")
    sensors.write_sensor_validation(spark, data_dir, valid_path, bad_path)
    valid = spark.read.parquet(valid_path)
    bad = spark.read.parquet(bad_path)
    raw = read_table(spark, data_dir, "sensor_feed")
    assert valid.count() + bad.count() == raw.select("feed_offset").distinct().count()
    assert set(bad.columns) == {"feed_offset", "value", "reason"}
    with pytest.raises(Exception):
        sensors.write_sensor_validation(spark, data_dir, valid_path, bad_path)


def test_person_rows_inserted_per_partition(spark, data_root, scratch_dir):
    from tideline.plans.connectors import insert_persons_per_partition, persons

    data_dir = os.path.join(data_root, "odd")
    insert_persons_per_partition(spark, data_dir, lambda: FileConnection(scratch_dir))
    written = Counter((r["id"], r["name"], r["age"]) for r in read_jsonl(scratch_dir, "conn-"))
    assert written == Counter(tuple(r) for r in persons(spark, data_dir).collect())
