import numpy as np
import pytest

from tests.llm.rows import ODD, prose, table
from tideline.llm.linear import hinge_dual_descent
from tideline.llm.quality import quality_scorer
from tideline.llm.toxicity import toxicity_scorer


def test_dual_descent_separates_and_bounds_its_weights():
    rng = np.random.default_rng(1)
    rows = [np.unique(np.append(rng.integers(2, 50, 8), i % 2)) for i in range(200)]
    positive = np.arange(200) % 2 > 0
    weights, bias = hinge_dual_descent(rows, positive, np.ones(50), cost=1.0, epochs=20)
    assert weights[1] > 0 > weights[0]
    assert all((weights[r].sum() / np.sqrt(len(r)) + bias > 0) == p for r, p in zip(rows, positive))


@pytest.mark.parametrize("scorer,label,mark", [(toxicity_scorer, "toxic", "blockhead"), (quality_scorer, "quality", "well")])
def test_held_out_texts_are_told_apart(spark, scorer, label, mark):
    # The marking words are made up; half of the texts hold one.
    rows = [(i, " ".join([prose(i, 30), mark * (i % 2), prose(i + 1000, 30)])) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(300)] + [(None, 1, "x"), (301, None, "x"), (5, 1, "x")],
                                   f"doc_id bigint, {label} int, text string")
    df = table(spark, rows + ODD)
    got = df.select("doc_id", "text", scorer(df, labels)(df.text).alias("p")).collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.p <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and 300 <= r.doc_id < 400]
    assert np.mean([(r.p >= 0.5) == (r.doc_id % 2 > 0) for r in held]) >= 0.95
    for few in (labels.limit(0), labels.where(f"{label} = 1")):
        share = {r.p for r in df.select(scorer(df, few)(df.text).alias("p")).collect()}
        assert len(share) == 1 and 0 < share.pop() < 1
    assert df.limit(0).select(scorer(df.limit(0), labels)(df.text)).count() == 0
