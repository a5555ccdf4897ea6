"""The corpus operators over whole tables, each as a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rankframe.llm import (best_fit, chat, decontamination, jaccard_join, language, licenses, packing, periodic_runs,
                           quality, repeats, token_files, turn_repair, url_rules)
from rankframe.llm.tokens import tokenizer_file
from rankframe.session import materialize, read_table, scratch_path


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences of 1024 ids: one row for each piece, read back from them."""
    sequences = packing.pack_table(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return packing.packed_pieces(materialize(sequences, "sequences", "zstd"))


def pack_whole_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed, whole if it fits, into as few sequences of 2048 ids as can be: one row for each piece."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = materialize(best_fit.whole_documents(docs, tokenizer_file()), "pieces", "zstd")
    return packing.packed_pieces(materialize(best_fit.pack_whole(pieces, pieces.count()), "sequences", "zstd"))


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files, read back from them."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words and which benchmark items it repeats verbatim."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("row"), "text")
    found = decontamination.find_matches(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda x: x.isNotNull())))
    return found.select(F.col("row").alias("doc_id"), "n_words", "n_hit",
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, what is left without the 50-word passages of earlier documents."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("row"), "doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " "))
    return repeats.remove_repeats(docs).select(
        F.col("row").alias("doc_id"), "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group and number of near duplicates.

    Near duplicates share nine tenths of their three-word shingles.
    """
    return jaccard_join.similar_groups(read_table(spark, tables_dir, "documents"), size=3, percent=90,
                                       count_links=True)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether it and its host pass the rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return quality.judge(docs, keep_text=False).select("doc_id", "quality.*")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL rule that decides on each page, and its verdict."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Every conversation formatted for training, then read back: its turns and learned text as digests."""
    return chat.conversation_digests(chat.format_conversations(turns))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each of ``conversations`` (``conv_id``) the faults of its ``turns``, the cheapest repair and its digest.

    A conversation without turns needs no repair.
    """
    numbered = materialize(turn_repair.numbered_turns(turns), "numbered-turns")
    plans = materialize(turn_repair.plan_repairs(numbered), "repairs")
    hashes = turn_repair.conversation_hashes(turn_repair.repaired_turns(numbered, plans))
    gaps = (numbered.groupBy("conv_id", "turn").count().groupBy("conv_id")
            .agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps")))
    found = conversations.select("conv_id").distinct()
    for part in (plans, hashes, gaps):
        part = part.withColumnRenamed("conv_id", "key")
        found = found.join(part, F.col("conv_id").eqNullSafe(F.col("key")), "left").drop("key")
    number = lambda x: F.coalesce(x, F.lit(0)).cast("long")
    faults = [number(F.length(F.regexp_replace("faults", f"[^{name[0]}]", ""))).alias(name)
              for name in ("blank", "duplicate", "truncated")]
    return found.select("conv_id", number("gaps").alias("gaps"), *faults, number("illegal").alias("illegal"),
                        number("cost").alias("cost"), F.coalesce("edits", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` (``doc_id``, ``text``) its periodic runs, the longest one and what is left without repeats."""
    found = periodic_runs.collapse_runs(docs.select(F.col("doc_id").alias("row"), "text"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " "))
    return (found.withColumn("longest", longest)
            .select(F.col("row").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
                    F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256)
                    .alias("runs_sha256"), F.sha2(words, 256).alias("collapsed_sha256")))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence sentences and licences that every document states."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and web page, from text, markup, address and host.

    A document's ``source`` stands for its host; the documents' labels train the letter statistics.
    """
    docs, pages = (read_table(spark, tables_dir, name) for name in ("documents", "pages"))
    rows = docs.select("doc_id", "text", F.col("source").alias("host")).unionByName(
        language.page_rows(pages), allowMissingColumns=True)
    return language.identify(rows, language.train_letters(docs))
