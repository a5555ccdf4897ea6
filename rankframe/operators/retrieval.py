"""Retrieval of candidates: for each query text, the documents that match its words best by BM25."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from rankframe.operators.ranking import top_k_per_group
from rankframe.session import materialize

#: How soon repeats of a word stop counting, and how much a document's length matters.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
#: Matches of a query word in a document that one task scores. It bounds the task's memory.
TASK_MATCHES = 2_000_000
#: Words of documents that one task counts, for the same reason.
TASK_WORDS = 2_000_000


def text_words(text: str) -> Column:
    """The words of a text in lower case: runs of letters, marks and numbers of any script."""
    words = F.filter(F.split(text, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.lower(w))


def score_documents(held: DataFrame, asked: DataFrame, mean_words: float) -> DataFrame:
    """The score of each document of ``held`` for each query of ``asked`` that shares a word with it.

    A frequent word matches nearly every document for every query that has it, so the matches far outnumber
    the rows of both tables. The documents are therefore dealt over as many tasks as the matches need.
    """
    matches = asked.agg(F.sum("df")).first()[0] or 0
    tf, length = F.col("tf"), F.col("n_words") / F.lit(mean_words)
    damped = (SATURATION + 1) * tf / (tf + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length))
    return (held.repartition(max(1, math.ceil(matches / TASK_MATCHES)), "doc_id")
            .join(asked.drop("df"), "word").groupBy("doc_id", "item_id")
            .agg(F.count(F.lit(1)).alias("n_covered"), F.sum("tf").alias("sum_tf"), F.first("n_words").alias("n_words"),
                 F.round(F.sum(F.col("rarity") * damped), 6).alias("score")))


def retrieve_candidates(docs: DataFrame, queries: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``).

    Returns ``item_id, rank, doc_id, n_covered, sum_tf, n_words, score``: how many distinct words of the query
    the document holds, how often in total, and its length. Scores are rounded to six decimals; of equal ones
    the smaller ``doc_id`` goes first. Documents without words are left out.

    Documents are dealt over tasks by their number of words to be counted, and by their matches with the
    queries to be scored. Each task has whole documents and passes on no more than its own best ``k`` for each query.
    """
    asked = queries.select("item_id", F.explode(F.array_distinct(text_words("text"))).alias("word")).distinct()
    asked = materialize(asked.where("item_id is not null"), "query-words")
    worded = lambda rows: rows.select("doc_id", text_words("text").alias("words")).where(F.size("words") > 0)
    total = worded(docs).agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("mean")).first()
    # Whole documents are dealt before their words are counted: a split of the input may hold any number of words.
    tasks = max(1, math.ceil(total["n"] * (total["mean"] or 0) / TASK_WORDS))
    held = (worded(docs.select("doc_id", "text").repartition(tasks, "doc_id"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), F.explode("words").alias("word"))
            .join(asked.select("word").distinct(), "word", "left_semi")
            .groupBy("doc_id", "n_words", "word").agg(F.count(F.lit(1)).alias("tf")))
    held = materialize(held, "word-counts")
    spread = held.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (F.lit(total["n"]) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    asked = materialize(asked.join(spread, "word").select("item_id", "word", "df", rarity.alias("rarity")), "word-weights")

    scored = score_documents(held, asked, total["mean"])
    best = top_k_per_group(scored, ["item_id"], [F.desc("score"), F.asc("doc_id")], k, "rank")
    return best.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "n_covered", "sum_tf", "n_words", "score")


def retrieved_lines(found: DataFrame) -> DataFrame:
    """``qid, doc_id, line``: retrieved documents as candidate lines ``item_id#doc_id:n_covered,sum_tf,n_words,score``."""
    return found.select(F.col("item_id").alias("qid"), "doc_id", F.concat(F.col("item_id"), F.lit("#"), F.col("doc_id"), F.lit(":"), F.concat_ws(
        ",", *(F.col(c).cast("string") for c in ("n_covered", "sum_tf", "n_words", "score")))).alias("line"))
