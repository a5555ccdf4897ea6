"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes the documents that the stage before it left and returns documents with the same
columns, the last one the packed sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rankframe.llm import decontamination, jaccard_join, packing, quality, repeats
from rankframe.llm.tokens import tokenizer_file
from rankframe.session import materialize, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules themselves and whose host does."""
    rows = docs.select(F.struct("*").alias("row"), "source", "text")
    return quality.judge(rows, keep_text=False).where("quality.kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles.

    Of rows that repeat a ``doc_id`` one stays; rows without ``doc_id`` all stay.
    """
    groups = jaccard_join.similar_groups(docs)
    copies = materialize(groups.where("component_id <> doc_id").select("doc_id").distinct(), "copies")
    repeated = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                           .select("doc_id"), "repeated")
    kept = docs.join(copies, "doc_id", "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(
            kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of fifty words or more that an earlier document holds; drop documents cut to nothing."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    cut = repeats.remove_repeats(docs.select(F.struct(*others).alias("row"), "doc_id", "text"))
    kept = cut.where("n_removed = 0 or n_removed < n_words").select("row.*", "text")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that repeat a benchmark item's words verbatim."""
    found = decontamination.find_matches(docs.select(F.struct("*").alias("row"), "text"),
                                         read_table(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0").select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return packing.pack_table(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark texts", benchmark_texts),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
