"""Removal of long passages that an earlier document already holds.

A passage is a window of 50 consecutive words. Overlapping words k-mers link the windows to a de Bruijn
graph, which is compacted before anything is compared: consecutive windows whose smallest k-mer is the
same occurrence make one block, about sixteen windows each, and every occurrence of a window lies in a
block of the same k-mer. Where a k-mer leads into one block only, the path does not branch and the block
is settled as a whole. Where it branches, the block's windows are read again from the source documents
by their coordinates and compared one by one. Finally the covered words are cut from the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rankframe.llm.arrays import per_chunk, ragged, span_codes, window_codes, without_words, words_of
from rankframe.session import materialize

WINDOW_WORDS = 50
KMER_WORDS = 20

BLOCK_SCHEMA = "kmer long, block long, doc_id long, text_key int, start int, windows int"


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def graph_blocks(docs: DataFrame, window: int = WINDOW_WORDS, k: int = KMER_WORDS) -> DataFrame:
    """The blocks of all windows of ``docs`` (``doc_id``, ``text_key``, ``text``)."""
    reach = window - k + 1

    def blocks(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(chunk.column("text"))
        kmers = window_codes(words.code, k)
        least = np.arange(len(kmers))
        done = 1
        while done < reach:  # the first smallest k-mer among ``done`` ones, doubled
            step = min(done, reach - done)
            left, right = least[:-step], least[step:]
            least = np.where(kmers[right] < kmers[left], right, left)
            done += step
        begin = ragged(words.first[:-1], np.maximum(words.counts - window + 1, 0))
        least = least[begin]
        new = np.ones(len(begin), bool)
        new[1:] = (np.diff(begin) != 1) | (np.diff(least) != 0)
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(begin)))
        start = begin[first]
        row = words.row_of(start)
        code = span_codes(words.code, start, start + count + window - 1)
        owner = pa.array(row)
        return pa.record_batch(
            [_signed(kmers[least[first]]), _signed(code), chunk.column("doc_id").take(owner),
             chunk.column("text_key").take(owner), pa.array((start - words.first[row]).astype(np.int32)),
             pa.array(count.astype(np.int32))],
            names=["kmer", "block", "doc_id", "text_key", "start", "windows"])
    return docs.select("doc_id", "text_key", "text").mapInArrow(per_chunk(blocks), BLOCK_SCHEMA)


def _source_windows(branching: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """The windows of each distinct block, read from its first document: one row for each window."""
    places = (branching.groupBy("kmer", "block")
              .agg(F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("source"))
              .groupBy("source.doc_id", "source.text_key")
              .agg(F.collect_list(F.struct("kmer", "block", "source.start", "source.windows")).alias("places")))

    def windows(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(chunk.column("text"))
        places = chunk.column("places")
        row = np.repeat(np.arange(len(places)), np.diff(places.offsets.to_numpy()))
        kmer, block, start, count = (places.flatten().field(i) for i in range(4))
        count = count.to_numpy().astype(np.int64)
        each = np.repeat(np.arange(len(row)), count)
        at = ragged(words.first[row] + start.to_numpy(), count)
        owner = pa.array(each)
        return pa.record_batch(
            [kmer.take(owner), block.take(owner), pa.array((at - np.repeat(
                words.first[row] + start.to_numpy(), count)).astype(np.int32)),
             _signed(window_codes(words.code, window)[at]), chunk.column("doc_id").take(pa.array(row[each]))],
            names=["kmer", "block", "place", "code", "source_doc"])
    return (docs.join(places, ["doc_id", "text_key"]).select("doc_id", "text", "places")
            .mapInArrow(per_chunk(windows), "kmer long, block long, place int, code long, source_doc long"))


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, k: int = KMER_WORDS) -> DataFrame:
    """Per document the word spans that windows of smaller documents cover.

    ``docs`` has ``doc_id``, ``text_key`` and ``text``; the result ``doc_id``, ``text_key`` and ``spans``,
    an array of the first window and the number of windows on from it.
    """
    blocks = materialize(graph_blocks(docs.where("doc_id is not null"), window, k), "blocks")
    # Written first, so that the join below deals out both sides anew and can split a frequent k-mer.
    shared = (blocks.groupBy("kmer")
              .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
                   (F.min("block") != F.max("block")).alias("branches"))
              .where("first_doc < last_doc").drop("last_doc"))
    shared = materialize(shared, "shared-kmers")
    found = materialize(blocks.join(shared, "kmer"), "shared-blocks")
    whole = found.where("not branches and doc_id > first_doc").select(
        "doc_id", "text_key", "start", "windows")
    branching = found.where("branches")
    windows = materialize(_source_windows(branching, docs, window), "windows")
    owners = windows.groupBy("kmer", "code").agg(F.min("source_doc").alias("owner"))
    owned = (windows.join(owners, ["kmer", "code"]).groupBy("kmer", "block")
             .agg(F.min("owner").alias("least"), F.collect_list(F.struct("place", "owner")).alias("owners")))
    owned = materialize(owned, "owners")  # as above, for a frequent block
    parts = (branching.join(owned, ["kmer", "block"]).where("doc_id > least")
             .select("doc_id", "text_key", "start",
                     F.explode(F.expr("filter(owners, x -> x.owner < doc_id)")).alias("x"))
             .select("doc_id", "text_key", (F.col("start") + F.col("x.place")).alias("start"),
                     F.lit(1).alias("windows")))
    return (whole.unionByName(parts).groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))


def remove_repeats(rows: DataFrame, window: int = WINDOW_WORDS, k: int = KMER_WORDS) -> DataFrame:
    """Cut every word that a window of a document with a smaller ``doc_id`` covers.

    ``rows`` has ``row`` (any value), ``doc_id`` and ``text``. Returns ``row``, ``text`` without those
    words and the white space after them, ``n_words`` and ``n_removed``. Windows are judged on the given
    texts, not on what is left. A null text has no words and stays null; a row without ``doc_id`` stays
    whole and removes nothing; rows that share a ``doc_id`` do not remove each other's words.
    """
    keyed = rows.select("row", F.col("doc_id").cast("long"), "text", F.hash("text").alias("text_key"))
    spans = repeated_spans(keyed.drop("row"), window, k)

    def cut(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts, spans = chunk.column("text"), chunk.column("spans")
        words = words_of(texts)
        starts, counts = (spans.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
        sizes = np.where(spans.is_valid().to_numpy(zero_copy_only=False), np.diff(spans.offsets.to_numpy()), 0)
        starts = starts + np.repeat(words.first[:-1], sizes)
        depth = np.zeros(len(words.code) + 1, np.int64)
        np.add.at(depth, starts, 1)
        np.add.at(depth, starts + counts + window - 1, -1)
        covered = np.cumsum(depth[:-1]) > 0
        removed = np.diff(np.append(0, np.cumsum(covered))[words.first])
        kept = without_words(texts, words, covered)
        return pa.record_batch([chunk.column("row"), kept, pa.array(words.counts), pa.array(removed)],
                               names=["row", "text", "n_words", "n_removed"])
    schema = rows.select("row", "text").schema.add("n_words", "long").add("n_removed", "long")
    return (keyed.join(spans, ["doc_id", "text_key"], "left").select("row", "text", "spans")
            .mapInArrow(per_chunk(cut), schema))
