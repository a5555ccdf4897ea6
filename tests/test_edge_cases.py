"""Parsing, formatting and failure rules of the text sources and scoring."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from rankframe.functions.vectors import two_decimals
from rankframe.operators.features import fit_max_abs, max_abs_scale
from rankframe.operators.scoring import linear_score, score_softmax
from rankframe.sources.candidates import candidates_quarantine, candidates_read
from rankframe.sources.models import model_load


def test_two_decimal_format(spark):
    values = [0.125, 0.375, 0.015, 0.025, 0.999, -0.001, 10.0, 0.0, -2.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(two_decimals("v")).collect()]
    assert got == ["0.12", "0.38", "0.01", "0.03", "1", "-0", "10", "0", "-2.5"]


def candidate_frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id long, value string")


def test_candidate_rules(spark):
    # Made-up candidate lines covering each rejection rule.
    texts = ["junk", "7#", "7#0:1#x", "7#0:1,2#", "8#0:1,2", "8#1", "7#1:3,4,", "Q#", "6#0:1:2", "5#0:4:"]
    lines = candidate_frame(spark, texts)
    kept = {r["line_id"]: (r["qid"], r["doc_id"], r["features"])
            for r in candidates_read(lines).collect()}
    assert kept == {3: ("7", "0", [1.0, 2.0]), 6: ("7", "1", [3.0, 4.0]), 9: ("5", "0", [4.0])}
    reasons = {r["line_id"]: r["reason"] for r in candidates_quarantine(lines).collect()}
    assert reasons == {0: "line", 1: "line", 2: "line", 4: "query", 5: "query", 7: "line",
                       8: "query"}


def test_candidate_bad_number_fails(spark):
    with pytest.raises(PySparkException):
        candidates_read(candidate_frame(spark, ["9#0:1,x"])).collect()


def test_model_load_file_name_order(spark):
    rows = [("models/m/part-00001", 1, "3"), ("models/m/part-00001", 2, "4.0E-1"),
            ("models/m/part-00001", 3, " 5\t"), ("models/m/part-00000", 1, "1"),
            ("models/m/part-00000", 2, "-0.0"), ("models/m/part-00000", 3, "")]
    df = spark.createDataFrame(rows, "path string, line_no int, value string")
    got = [(r["feature_idx"], r["weight"]) for r in model_load(df).orderBy("feature_idx").collect()]
    assert got == [(0, 1.0), (1, 0.0), (2, 3.0), (3, 0.4), (4, 5.0)]
    assert str(got[1][1]) == "0.0"


def test_softmax_large_scores_finite(spark):
    docs = spark.createDataFrame([(1, 0, 1, [710.0]), (1, 1, 0, [0.0]), (2, 0, 0, [-800.0]),
                                  (2, 1, 0, [-790.0])],
                                 "qid long, doc_id long, label int, features array<double>")
    got = {(r["qid"], r["doc_id"]): r["p_score"]
           for r in score_softmax(docs, [0.0, 1.0], [1.0]).collect()}
    assert got[(1, 0)] == pytest.approx(1.0)
    assert got[(1, 1)] == pytest.approx(0.0, abs=1e-300)
    assert got[(2, 1)] == pytest.approx(1 / (1 + 2.718281828459045 ** -10), rel=1e-12)


def test_width_mismatch_fails(spark):
    docs = spark.createDataFrame([(1, 0, 1, [1.0, 2.0])],
                                 "qid long, doc_id long, label int, features array<double>")
    with pytest.raises(ValueError):
        linear_score(docs, {"m": [0.0, 1.0]}, [1.0, 1.0])
    with pytest.raises(PySparkException):
        linear_score(docs, {"m": [0.0, 1.0]}, [1.0]).collect()


def test_model_bad_value_fails(spark):
    df = spark.createDataFrame([("models/m/part-00000", 1, "1.5"), ("models/m/part-00000", 2, "abc")],
                               "path string, line_no int, value string")
    with pytest.raises(PySparkException):
        model_load(df).collect()
