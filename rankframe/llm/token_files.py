"""Token ids as Parquet files that serve selective reads.

Each row is one document with its ids as a list column. Vocabulary ids repeat, so dictionary pages
store them in as many bits as the row group's distinct ids need. Row groups and pages have set sizes,
and the files carry page indexes, so a reader of some documents or of the counts alone fetches only
those pages and columns. Rows are in ascending ``doc_id`` order across and within the files.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from rankframe.llm.arrays import row_chunks
from rankframe.llm.tokens import ENCODE_BYTES, encoder

END_ID = 2
ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10

FILE_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to the new folder ``path``.

    ``part`` numbers the files in order and ``start_in_part`` counts the ids before a document in its
    file. A null or empty text is a document of the end id alone; null ``doc_id`` come first; repeated
    rows are kept.
    """
    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for chunk in row_chunks(batch, "text", ENCODE_BYTES):
                ids, first = encoder(tokenizer_path).encode(chunk.column(1))
                ids = np.insert(ids, first[1:], end_id).astype(np.int32)
                first = first + np.arange(len(first))
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
                yield pa.record_batch(
                    [chunk.column(0), pa.array(np.full(len(lists), part, np.int32)),
                     pa.array(before + first[:-1]), pa.array(np.diff(first)), lists],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                before += int(first[-1])

    (docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, FILE_SCHEMA)
     .write.option("compression", "zstd").option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.dictionary.page.size", 1 << 20).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder with ``start``, the ids of all documents before each.

    Only the count columns are read to number the files; there is one total for each file.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = sorted(files.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = np.cumsum([0] + [n for _, n in totals]).tolist()
    before = spark.createDataFrame([(part, start) for (part, _), start in zip(totals, starts)],
                                   "part int, part_start long")
    return (files.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    def digest(batches):
        for batch in batches:
            lists = batch.column("ids")
            values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            edges = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(edges[:-1], edges[1:])]
            yield pa.record_batch([*batch.columns[:-1], pa.array(sums, pa.int64())],
                                  names=[*batch.schema.names[:-1], "ids_crc32"])
    others = [c for c in tokens.columns if c != "ids"]
    schema = tokens.select(others).schema.add("ids_crc32", "long")
    return tokens.select(*others, "ids").mapInArrow(digest, schema)
