"""Packing of tokenized documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. Pieces are dealt at random into groups of
bounded size, and each group is packed on its own by first-fit decreasing: the largest piece first,
each into the first sequence with room. A tournament tree over the free space of the sequences finds
that sequence in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, functions as F

from rankframe.llm.arrays import per_chunk
from rankframe.llm.tokens import ENCODE_BYTES, encoder
from rankframe.session import materialize

SEQUENCE_TOKENS = 1024
END_ID = 0
GROUP_PIECES = 20_000

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, tokens binary"
PLACE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
SEQUENCE_SCHEMA = ("sequence_id long, tokens binary, id_bytes int, pieces array<struct<"
                   + ", ".join(f"{c}: long" for c in PLACE_FIELDS) + ">>")


def random_draw() -> Column:
    """A random whole number for each row, the same whenever a task is run again."""
    return (F.rand() * (1 << 53)).cast("long")


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                  end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and cut each document into pieces of up to ``capacity`` ids.

    ``tokens`` holds a piece's ids as little-endian unsigned integers, of two bytes where the vocabulary allows
    it, else of four (see :func:`piece_ids`); ``start`` counts its document's ids before it. A null or empty
    text is a document of the end id alone. Rows are treated one by one, so repeated rows and null ids keep
    their own pieces. ``draw`` is a random number for each piece, by which :func:`pack` deals out even pieces
    that are all alike.
    """
    def cut(chunk: pa.RecordBatch) -> pa.RecordBatch:
        encode = encoder(tokenizer_path)
        ids, first = encode.encode(chunk.column(1))
        ids = np.insert(ids, first[1:], end_id).astype(encode.id_type)
        first = first + np.arange(len(first))
        sizes = np.diff(first)
        pieces = -(-sizes // capacity)
        row = np.repeat(np.arange(len(sizes)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        length = np.minimum(sizes[row] - start, capacity)
        edges = np.append(first[row] + start, first[-1]).astype(np.int32) * ids.itemsize
        tokens = pa.BinaryArray.from_buffers(
            pa.binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(ids)])
        return pa.record_batch([chunk.column(0).take(pa.array(row)), pa.array(start), pa.array(length),
                                pa.array(sizes[row]), tokens],
                               names=["doc_id", "start", "length", "doc_tokens", "tokens"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        per_chunk(cut, most=ENCODE_BYTES), PIECE_SCHEMA).withColumn("draw", random_draw())


def piece_ids(tokens: pa.ChunkedArray, total: int) -> np.ndarray:
    """The ids of pieces as :func:`cut_documents` stores them, ``total`` in number, one piece after another."""
    tokens = tokens.combine_chunks()
    edges = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset:tokens.offset + len(tokens) + 1]
    data = np.frombuffer(tokens.buffers()[2], np.uint8)[edges[0]:edges[-1]]
    return data.view(f"<u{len(data) // total}")


def stored_sequences(placed: pa.Table, fields: list[str], pad_to: int = 0, pad_id: int = END_ID) -> pa.Table:
    """One row for each sequence of ``placed``, whose pieces follow one another with ``sequence_id`` and ``offset``.

    ``tokens`` holds the sequence's ids as little-endian unsigned integers of ``id_bytes`` bytes each, and
    ``pieces`` the given fields of its pieces. With ``pad_to``, a sequence is filled up to that length with
    ``pad_id``, unless its length is a power of two.
    """
    lengths = placed["length"].to_numpy()
    first = np.flatnonzero(placed["offset"].to_numpy() == 0)
    edges = np.append(first, placed.num_rows)
    ends = np.append(0, np.cumsum(lengths))[edges]
    sizes = np.diff(ends)
    ids = piece_ids(placed["tokens"], int(ends[-1]))
    padding = np.where(sizes & (sizes - 1), np.maximum(pad_to - sizes, 0), 0)
    if padding.any():
        ids = np.insert(ids, np.repeat(ends[1:], padding), pad_id)
    byte_edges = np.append(0, np.cumsum(sizes + padding)) * ids.itemsize
    columns = [placed[c].combine_chunks() for c in fields]
    return pa.table({
        "sequence_id": placed["sequence_id"].take(pa.array(first)),
        "tokens": pa.BinaryArray.from_buffers(
            pa.binary(), len(first), [None, pa.py_buffer(byte_edges.astype(np.int32)), pa.py_buffer(ids)]),
        "id_bytes": pa.array(np.full(len(first), ids.itemsize, np.int32)),
        "pieces": pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.StructArray.from_arrays(columns, fields))})


def first_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, in the given order: the first bin with room, else a new one.

    ``free`` is a tournament tree: a leaf holds the free space of a bin, an inner node the larger of
    its two children's, so a walk from the root finds the first bin with room.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free = [capacity] * (2 * leaves)
    chosen = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        free[node] -= size
        chosen.append(node - leaves)
        while node > 1:
            node //= 2
            left, right = free[2 * node], free[2 * node + 1]
            free[node] = left if left > right else right
    return chosen


def _placed(group: pa.Table, number: int, capacity: int) -> pa.Table:
    """A group's pieces in the order of their sequences, with ``sequence_id`` and ``offset``."""
    group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
    bins = np.array(first_fit(group["length"].to_pylist(), capacity), np.int64)
    order = np.argsort(bins, kind="stable")
    group, bins = group.take(pa.array(order)), bins[order]
    lengths = group["length"].to_numpy()
    before = np.cumsum(lengths) - lengths
    offset = before - before[np.searchsorted(bins, bins)]
    return (group.drop_columns(["packing_group"]).append_column("sequence_id", pa.array((number << 32) + bins))
            .append_column("offset", pa.array(offset)))


def _dealt(pieces: DataFrame, rows: int, group_pieces: int) -> GroupedData:
    groups = max(1, -(-rows // group_pieces))
    dealt = pieces.withColumn("packing_group", F.pmod("draw", F.lit(groups)))
    return dealt.groupBy("packing_group")


def pack(pieces: DataFrame, rows: int, capacity: int = SEQUENCE_TOKENS,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``start``, ``length``, ``draw``, any others).

    ``rows`` is the number of pieces, from which the number of random groups follows. Offsets run from
    0 without gaps within a sequence. An empty table gives an empty table.
    """
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return _dealt(pieces, rows, group_pieces).applyInArrow(
        lambda key, group: _placed(group, key[0].as_py(), capacity), schema)


def pack_sequences(pieces: DataFrame, rows: int, capacity: int = SEQUENCE_TOKENS,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The packed sequences of ``pieces`` as :func:`cut_documents` gives them, padded; see :func:`stored_sequences`."""
    def join(key: tuple, group: pa.Table) -> pa.Table:
        return stored_sequences(_placed(group, key[0].as_py(), capacity), PLACE_FIELDS, pad_to=capacity)
    return _dealt(pieces, rows, group_pieces).applyInArrow(join, SEQUENCE_SCHEMA)


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row for each piece in ``sequences``, with its fields and the CRC-32 of its ids as they stand there."""
    schema = sequences.select(F.explode("pieces").alias("piece")).select("piece.*").schema
    names = schema.names

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("pieces")
            sequence = np.repeat(np.arange(batch.num_rows), held.value_lengths().to_numpy())
            fields = dict(zip(names, held.flatten().flatten()))
            tokens, width = batch.column("tokens"), batch.column("id_bytes").to_numpy()[sequence]
            data = memoryview(tokens.buffers()[2] or b"")
            first = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset:][sequence]
            start = first + fields["offset"].to_numpy() * width
            end = start + fields["length"].to_numpy() * width
            sums = [zlib.crc32(np.frombuffer(data[a:b], f"<u{w}").astype("<u4"))
                    for a, b, w in zip(start.tolist(), end.tolist(), width.tolist())]
            fields |= {"ids_crc32": pa.array(sums, pa.int64()),
                       "sequence_id": batch.column("sequence_id").take(pa.array(sequence))}
            yield pa.record_batch(fields)
    return sequences.select("sequence_id", "tokens", "id_bytes", "pieces").mapInArrow(
        read, schema.add("ids_crc32", "long").add("sequence_id", "long"))


def pack_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The training sequences of ``docs`` (``doc_id``, ``text``); see :func:`pack_sequences`."""
    pieces = materialize(cut_documents(docs, tokenizer_path), "pieces", "zstd")
    return pack_sequences(pieces, pieces.count())
