import os

import pytest

import corpus_pipeline
from tests.llm.rows import ODD, prose, table


@pytest.fixture
def tables(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(100, 180)], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(0, prose(999, 40))], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_each_stage_decides_on_what_the_one_before_kept(spark, tables):
    # "junk" stands for what makes a text bad here; the address is made up.
    rows = [(i, prose(i, 150) + (" junk" * 40 if i % 4 == 0 else "")) for i in range(100, 200)]
    rows += [(201, rows[1][1]), (202, rows[1][1] + " end"), (203, prose(203, 60) + " " + prose(999, 40)),
             (204, prose(204, 60) + " reach kim@mail.example.com now")]
    table(spark, rows).write.parquet(f"{tables}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{tables}/{number}")
        result = spark.read.parquet(f"{tables}/{number}")
        if number < 4:
            assert result.columns == docs.columns
        docs = result
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = {i for i, _ in rows if i >= 200 or i % 4}
    assert kept[0] == good
    assert kept[1] == good - {201, 202} and kept[2] == kept[1] - {203} and kept[3] == kept[4] == kept[2]
    clean = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/3").collect()}
    assert clean[204].endswith(" reach <email> now") and clean[101] == rows[1][1]


def test_odd_rows_and_empty_tables_pass(spark, tables):
    for name, rows in (("odd", ODD), ("none", [])):
        folder = f"{tables}/{name}"
        for other in ("labels", "benchmark"):
            spark.read.parquet(f"{tables}/{other}.parquet").write.parquet(f"{folder}/{other}.parquet")
        table(spark, rows).write.parquet(f"{folder}/documents.parquet")
        packed = corpus_pipeline.run(spark, folder)
        assert (packed.count() > 0) == bool(rows)
