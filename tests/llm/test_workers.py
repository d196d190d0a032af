import os
import subprocess
import sys

REPOSITORY = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

JOB = f"""
import sys
sys.path.insert(0, {REPOSITORY!r})
from pyspark.sql import functions as F
from tideline.session import local_session
from tideline.llm.personal_data import learn_spans, redactor, span_finder
from tideline.llm.quality import quality_scorer
from tideline.llm.toxicity import toxicity_scorer

spark = local_session(cores=2)
docs = spark.createDataFrame([(i, "good words " * (i % 2) + "mail a@b.example") for i in range(20)], "doc_id bigint, text string")
labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality", "cast(doc_id % 2 as int) AS toxic")
model = learn_spans(docs)
columns = [f(F.col("text")) for f in (quality_scorer(docs, labels), toxicity_scorer(docs, labels), span_finder(spark, model),
                                      redactor(spark, model))]
assert docs.select(*columns).collect()[1][3] == "good words mail <email>"
"""


def test_fitted_models_reach_workers_that_lack_this_package(scratch_dir):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", JOB], cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
