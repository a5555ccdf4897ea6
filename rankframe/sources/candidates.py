"""Candidate lines ``qid#doc:v,v,...`` for pointwise ranking.

Rules (from the candidate text format):

* a line is kept when, after dropping trailing ``#`` characters, it splits on
  ``#`` into exactly two parts: the qid text and the payload;
* a query (its qid text, compared exactly) is dropped whole when any kept
  payload, after dropping trailing ``:`` characters, does not split on ``:``
  into exactly two parts;
* otherwise the payload is the doc id text and the values, which lose trailing
  commas and split on ``,``; a value that is not a number fails the job.

The query-level rule is a left anti join against the set of bad qids; Spark's
adaptive execution broadcasts that set when it is small and splits a skewed
qid otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _split_lines(lines: DataFrame) -> DataFrame:
    parts = F.split(F.regexp_replace("value", "#+$", ""), "#", -1)
    payload = F.regexp_replace(F.col("_parts")[1], ":+$", "")
    return (lines.select("line_id", "value", parts.alias("_parts"))
            .withColumn("_line_ok", F.size("_parts") == 2)
            .withColumn("_payload", F.when(F.col("_line_ok"), F.split(payload, ":", -1))))


def drop_malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that split on ``#`` into exactly two parts (trailing ``#`` dropped)."""
    return _split_lines(lines).where("_line_ok").select(*lines.columns)


def _bad_queries(split: DataFrame) -> DataFrame:
    return (split.where(F.col("_line_ok") & (F.size("_payload") != 2))
            .select(F.col("_parts")[0].alias("qid")).distinct())


def drop_malformed_queries(split: DataFrame) -> DataFrame:
    """Kept lines (with ``_parts``/``_payload``) minus every line of a query with a bad payload."""
    return (split.withColumn("qid", F.col("_parts")[0])
            .join(_bad_queries(split), "qid", "left_anti"))


def candidates_read(lines: DataFrame) -> DataFrame:
    """``line_id, qid, doc_id, features`` of the kept lines of kept queries."""
    split = _split_lines(lines).where("_line_ok")
    kept = drop_malformed_queries(split)
    values = F.split(F.regexp_replace(F.col("_payload")[1], ",+$", ""), ",", -1)
    checked = F.when(F.col("_payload").isNull(), F.lit(None)).when(
        F.forall(values, lambda v: v.rlike(_NUM)), values).otherwise(
        F.raise_error(F.concat(F.lit("candidate value is not a number: "),
                               F.substring("value", 1, 200))))
    return kept.select("line_id", "qid", F.col("_payload")[0].alias("doc_id"),
                       checked.cast("array<double>").alias("features"))


def candidates_quarantine(lines: DataFrame) -> DataFrame:
    """``line_id, reason`` of rejected lines: 'line' (bad ``#`` split) or 'query'."""
    split = _split_lines(lines)
    bad_lines = split.where(~F.col("_line_ok")).select("line_id", F.lit("line").alias("reason"))
    ok = split.where("_line_ok").withColumn("qid", F.col("_parts")[0])
    bad_query_lines = (ok.join(_bad_queries(split), "qid", "left_semi")
                       .select("line_id", F.lit("query").alias("reason")))
    return bad_lines.unionByName(bad_query_lines)
