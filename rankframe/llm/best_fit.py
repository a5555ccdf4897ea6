"""Packing of whole documents into as few training sequences as can be, with proof where it succeeds.

Pieces are dealt at random into partitions and packed there by best-fit decreasing: the largest piece
first, each into the sequence that it fills best. Dual-feasible functions give a lower bound on the
number of sequences that a partition's pieces need. A partition that meets its bound is packed as well
as possible and is settled. The others exchange their documents: these are dealt anew among them and packed
again, as long as that saves sequences. Until then only lengths are read; the token ids move once, to their
final partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rankframe.llm.arrays import per_chunk
from rankframe.llm.packing import random_draw, stored_sequences
from rankframe.llm.tokens import ENCODE_BYTES, encoder

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces of one partition, about.
PARTITION_PIECES = 10_000
#: Times that documents are dealt out at most.
DEALS = 4
#: Rounding functions that the bound tries.
ROUNDINGS = 40

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, tokens binary"
PLACE_FIELDS = ["doc_id", "piece", "start", "length", "offset"]
SEQUENCE_SCHEMA = ("sequence_id long, tokens binary, id_bytes int, pieces array<struct<doc_id: long, piece: int, "
                   "start: long, length: long, offset: long>>")


def whole_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                    end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``); only a document longer than ``capacity`` is cut.

    All of its pieces but the first are then of full length. ``tokens`` holds a piece's ids as little-endian
    integers, of two bytes where the vocabulary allows it, else of four; ``draw`` is a random number for each
    piece. A null or empty text is a document of the end id alone; repeated rows keep their own pieces.
    """
    def cut(chunk: pa.RecordBatch) -> pa.RecordBatch:
        encode = encoder(tokenizer_path)
        ids, first = encode.encode(chunk.column(1))
        ids = np.insert(ids, first[1:], end_id).astype(encode.id_type)
        first = first + np.arange(len(first))
        sizes = np.diff(first)
        pieces = -(-sizes // capacity)
        row = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        end = sizes[row] - (pieces[row] - 1 - piece) * capacity
        start = np.maximum(end - capacity, 0)
        edges = np.append(first[row] + start, first[-1]).astype(np.int32) * ids.itemsize
        tokens = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(ids)])
        return pa.record_batch([chunk.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                                pa.array(end - start), tokens],
                               names=["doc_id", "piece", "start", "length", "tokens"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        per_chunk(cut, most=ENCODE_BYTES), PIECE_SCHEMA).withColumn("draw", random_draw())


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, in the given order: the one it leaves the least room in, else a new one.

    ``rooms`` lists the bins by free space, and a bit of ``open_rooms`` tells which lists hold any.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = bins = 0
    chosen = []
    for size in sizes:
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen.append(rooms[room].pop())
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room = capacity
            chosen.append(bins)
            bins += 1
        if room > size:
            rooms[room - size].append(chosen[-1])
            open_rooms |= 1 << (room - size)
    return chosen


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``counts[s]`` pieces of each size ``s`` up to ``capacity`` need.

    A dual-feasible function changes sizes so that whatever fits into a bin still does; the sum of the
    changed sizes is then a bound as well. Two families are tried: one leaves out sizes below a threshold and
    takes those that leave less room than it as full, the other rounds to parts of a bin.
    """
    sizes = np.arange(capacity + 1)
    mass = np.append(0, np.cumsum(counts * sizes))
    number = np.append(0, np.cumsum(counts))
    low = np.arange(capacity // 2 + 1)
    high = capacity - low + 1  # sizes from here on count as full
    thresholds = mass[high] - mass[low] + capacity * (number[-1] - number[high])
    best = int(-(-thresholds.max() // capacity))
    for k in range(1, ROUNDINGS + 1):
        parts, rest = np.divmod((k + 1) * sizes, capacity)
        changed = np.where(rest == 0, k * sizes, parts * capacity)
        best = max(best, int(-(-(counts * changed).sum() // (k * capacity))))
    return best


def _verdicts(pieces: DataFrame, capacity: int) -> DataFrame:
    """For each ``partition`` its pieces, the sequences that best-fit decreasing makes, and their lower bound.

    Only the number of pieces of each length is gathered for a partition, so at most ``capacity`` numbers.
    """
    def judge(batches):
        for batch in batches:
            rows = []
            for lengths in batch.column(1).to_pylist():
                counts = np.zeros(capacity + 1, np.int64)
                for x in lengths:
                    counts[x["length"]] = x["n"]
                sizes = np.repeat(np.arange(capacity + 1), counts)[::-1].tolist()
                rows.append((len(sizes), max(best_fit(sizes, capacity)) + 1, least_bins(counts, capacity)))
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.record_batch([batch.column(0), *columns], names=["partition", "pieces", "bins", "bound"])
    return (pieces.groupBy("partition", "length").agg(F.count("*").alias("n")).groupBy("partition")
            .agg(F.collect_list(F.struct("length", "n")).alias("lengths"))
            .mapInArrow(judge, "partition long, pieces long, bins long, bound long"))


def deal_out(pieces: DataFrame, rows: int, capacity: int = SEQUENCE_TOKENS,
             partition_pieces: int = PARTITION_PIECES, deals: int = DEALS) -> DataFrame:
    """Add ``partition`` to ``pieces`` (``length``, ``draw``, any others): where each is packed in the end.

    ``rows`` is the number of pieces. The verdicts on the partitions come to the driver, one small row for about
    ``partition_pieces`` pieces, and go back as one byte for each, so that a piece finds its partition by itself.
    """
    settled, last, unsettled = F.lit(None).cast("long"), F.lit(0).cast("long"), None
    for deal in range(deals):
        groups = max(1, -(-rows // partition_pieces))
        drawn = F.pmod(F.xxhash64("draw", F.lit(deal)), F.lit(groups))
        left = pieces.select("length", settled.alias("settled"), drawn.alias("partition")).where("settled is null")
        verdicts = _verdicts(left, capacity).toPandas()
        if unsettled is not None and verdicts.bins.sum() >= unsettled:
            break  # nothing gained, so the deal before stands
        met = np.zeros(groups, np.uint8)
        met[verdicts.partition[verdicts.bins == verdicts.bound]] = 1
        last = F.lit(deal << 36) + drawn
        is_met = F.substring(F.lit(met.tobytes()), drawn.cast("int") + 1, F.lit(1)) == F.lit(b"\x01")
        settled = F.coalesce(settled, F.when(is_met, last))
        open_ones = verdicts[verdicts.bins > verdicts.bound]
        rows, unsettled = int(open_ones.pieces.sum()), open_ones.bins.sum()
        if not rows:
            break
    return pieces.withColumn("partition", F.coalesce(settled, last))


def pack_whole(pieces: DataFrame, rows: int, capacity: int = SEQUENCE_TOKENS,
               partition_pieces: int = PARTITION_PIECES, deals: int = DEALS) -> DataFrame:
    """The packed sequences of ``pieces`` as :func:`whole_documents` gives them, one row for each.

    See :func:`~rankframe.llm.packing.stored_sequences`; they are not padded. ``pieces`` must be a stored table, so that its draws stay. Equal pieces may change
    places between runs; an empty table gives an empty table.
    """
    def fill(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins = np.array(best_fit(group["length"].to_pylist(), capacity), np.int64)
        order = np.argsort(bins, kind="stable")
        group, bins = group.take(pa.array(order)), bins[order]
        lengths = group["length"].to_numpy()
        before = np.cumsum(lengths) - lengths
        offset = before - before[np.searchsorted(bins, bins)]
        placed = (group.append_column("sequence_id", pa.array((key[0].as_py() << 24) + bins))
                  .append_column("offset", pa.array(offset)))
        return stored_sequences(placed, PLACE_FIELDS)
    dealt = deal_out(pieces, rows, capacity, partition_pieces, deals)
    return dealt.groupBy("partition").applyInArrow(fill, SEQUENCE_SCHEMA)
