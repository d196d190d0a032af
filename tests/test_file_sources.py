import os
from collections import Counter

from pyspark.sql import functions as F

from tideline.plans import roster
from tideline.sources.files import csv_scan
from tideline.sources.tables import read_table


def _write_files(spark, data_dir, table, folder):
    by_path = {}
    for r in read_table(spark, data_dir, table).select("path", "line_no", "value").collect():
        by_path.setdefault(r.path, []).append((r.line_no, r.value))
    for i, (path, lines) in enumerate(sorted(by_path.items())):
        with open(os.path.join(folder, f"file-{i:03d}.csv"), "w", newline="") as fh:
            fh.write("".join(v + "\n" for _, v in sorted(lines)))
    return by_path


def test_roster_files_give_the_table_rows(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    _write_files(spark, data_dir, "roster_lines", scratch_dir)
    valid, quarantine = roster.roster_files_scan(spark, scratch_dir)
    cols = ["id", "name", "age", "gender", "course", "score", "line_no"]
    want = roster.roster_csv_scan(spark, data_dir).select(*cols)
    assert Counter(tuple(r) for r in valid.select(*cols).collect()) == Counter(tuple(r) for r in want.collect())
    want_bad = roster.roster_quarantine(spark, data_dir)
    assert Counter(r.value for r in quarantine.collect()) == Counter(r.value for r in want_bad.collect())


def test_csv_reader_keeps_well_formed_rows(spark, scratch_dir):
    # Made-up students; the second row's age is malformed on purpose.
    with open(os.path.join(scratch_dir, "a.csv"), "w") as fh:
        fh.write("id|name|age|gender|course|score\n1|Ann|21|F|art|90\n2|Bo|20yrs|M|math|70\n")
    rows = csv_scan(spark, scratch_dir, mode="DROPMALFORMED").where(F.col("id").isNotNull()).collect()
    assert [(r.id, r.name, r.age) for r in rows] == [(1, "Ann", 21)]
    assert [(r.id, r.name, r.age) for r in csv_scan(spark, scratch_dir).collect()] == [(1, "Ann", 21), (2, "Bo", None)]


def test_line_numbers_follow_the_file_across_splits(spark, scratch_dir):
    from tideline.sources.files import numbered_lines

    folder = os.path.join(scratch_dir, "big")
    os.makedirs(folder)
    with open(os.path.join(folder, "lines.txt"), "w") as fh:
        fh.write("".join(f"line {i:06d}\n" for i in range(1, 20001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = numbered_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000 and all(r.value == f"line {r.line_no:06d}" for r in rows)
