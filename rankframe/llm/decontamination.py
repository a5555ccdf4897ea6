"""Benchmark decontamination with suffix arrays over the training documents.

Each chunk of training text is a shard with its own suffix array: word positions sorted by the words
that follow them. Every suffix of every benchmark item is looked up there by binary search, and matches
on consecutive positions join into the longest verbatim matches, with their places in the document and
the item. The array is sorted to the depth of the shortest match that counts, and leaves out positions
whose first words start no benchmark suffix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rankframe.llm.arrays import LETTER_WORD, per_chunk, ragged, window_codes, words_of

MATCH_WORDS = 10
#: Benchmark text that one pass over the documents looks for; more text takes more passes.
BLOCK_BYTES = 16 << 20

MATCH_TYPE = "array<struct<item_id:string,item_start:long,start:long,length:long>>"
_MATCH_ARROW = pa.struct([("item_id", pa.string()), *((c, pa.int64()) for c in ("item_start", "start", "length"))])
_FILTER_BITS = 22


@dataclass
class Suffixes:
    """The benchmark suffixes of a block: search keys, lengths and where each comes from."""

    low: np.ndarray
    high: np.ndarray
    words: np.ndarray
    place: np.ndarray
    item: np.ndarray
    item_ids: pa.Array
    filters: list[tuple[int, np.ndarray]]


def _keys(codes: np.ndarray, inside: np.ndarray, beyond: int) -> np.ndarray:
    """Rows of word codes as byte strings that sort like the word sequences."""
    keys = np.where(inside, codes, np.uint64(beyond)).astype(">u8")
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1] * 8}")[:, 0]


def benchmark_suffixes(item_ids: pa.Array, texts: pa.Array, match_words: int) -> Suffixes:
    """All suffixes that can start a match: ``match_words`` words, or the whole of a shorter item."""
    words = words_of(texts, LETTER_WORD, lower=True)
    need = np.minimum(words.counts, match_words)
    item = np.repeat(np.arange(len(need)), np.where(need > 0, words.counts - need + 1, 0))
    place = ragged(words.first[:-1], np.bincount(item, minlength=len(need)))
    span = np.arange(match_words)
    inside = span < need[item][:, None]
    at = np.minimum(place[:, None] + span, max(len(words.code) - 1, 0))
    codes = words.code[at] if len(place) else np.zeros((0, match_words), np.uint64)
    filters = []
    for size in np.unique(np.minimum(need[item], 3)):
        wanted = np.zeros(1 << _FILTER_BITS, bool)
        starts = window_codes(words.code, int(size))[place[np.minimum(need[item], 3) == size]]
        wanted[starts >> np.uint64(64 - _FILTER_BITS)] = True
        filters.append((int(size), wanted))
    return Suffixes(_keys(codes, inside, 0), _keys(codes, inside, (1 << 64) - 1), need[item],
                    place - words.first[item], item, item_ids, filters)


def longest_matches(texts: pa.Array, suffixes: Suffixes, match_words: int):
    """The words of ``texts`` and the longest matches: document row, item, item start, start, length."""
    words = words_of(texts, LETTER_WORD, lower=True)
    size = len(words.code)
    possible = np.zeros(size, bool)
    for length, wanted in suffixes.filters:
        starts = window_codes(words.code, length)
        possible[:len(starts)] |= wanted[starts >> np.uint64(64 - _FILTER_BITS)]
    places = np.flatnonzero(possible)
    ends = words.first[words.row_of(places) + 1]
    at = places[:, None] + np.arange(match_words)
    keys = _keys(words.code[np.minimum(at, max(size - 1, 0))] if size else at.astype(np.uint64),
                 at < ends[:, None], 0)
    order = np.argsort(keys, kind="stable")
    array, keys = places[order], keys[order]
    low, high = np.searchsorted(keys, suffixes.low), np.searchsorted(keys, suffixes.high, side="right")
    found = np.repeat(np.arange(len(low)), high - low)
    start = array[ragged(low, high - low)]
    # Matches of consecutive item words at consecutive document words are parts of one longer match.
    item, item_start = suffixes.item[found], suffixes.place[found]
    order = np.lexsort((start, start - item_start, item))
    found, start, item, item_start = found[order], start[order], item[order], item_start[order]
    row = words.row_of(start)
    new = np.ones(len(start), bool)
    new[1:] = ((np.diff(start) != 1) | (np.diff(item_start) != 1) | (np.diff(item) != 0) | (np.diff(row) != 0))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    length = start[last] - start[first] + suffixes.words[found[first]]
    row = row[first]
    return words, row, item[first], item_start[first], start[first] - words.first[row], length


def find_matches(rows: DataFrame, benchmark: DataFrame, match_words: int = MATCH_WORDS,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Look for ``benchmark`` (``item_id``, ``text``) in ``rows`` (``row``, any value; ``text``).

    Returns ``row``, ``n_words``, ``n_hit`` (words within any match) and ``matches``, the longest
    verbatim matches of at least ``match_words`` words, or of a shorter item's whole text. Words are runs
    of letters and digits, A-Z as a-z. Texts without words, null ones too, match nothing. The benchmark
    is sent to the executors in blocks of bounded size, one pass over the documents each.
    """
    sized = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    spark = rows.sparkSession
    result = rows.select("row", "text", F.array().cast(MATCH_TYPE).alias("matches"))
    for block in range(blocks):
        items = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        items = items.combine_chunks()
        suffixes = spark.sparkContext.broadcast(benchmark_suffixes(
            _whole(items.column("item_id")), _whole(items.column("text")), match_words))
        result = _search(result, suffixes, match_words, block == blocks - 1)
    return result


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _search(rows: DataFrame, suffixes, match_words: int, last: bool) -> DataFrame:
    """One pass: add a block's matches to ``matches``; the last pass also counts the words."""
    def search(chunk: pa.RecordBatch) -> pa.RecordBatch:
        block = suffixes.value
        words, row, item, item_start, start, length = longest_matches(chunk.column(1), block, match_words)
        earlier = chunk.column(2)
        new = pa.StructArray.from_arrays(
            [block.item_ids.take(pa.array(item)).cast(pa.string()),
             *(pa.array(x.astype(np.int64)) for x in (item_start, start, length))], fields=list(_MATCH_ARROW))
        owner = np.concatenate([np.repeat(np.arange(len(earlier)), np.diff(earlier.offsets.to_numpy())), row])
        order = np.argsort(owner, kind="stable")
        both = pa.concat_arrays([earlier.flatten().cast(_MATCH_ARROW), new]).take(pa.array(order))
        edges = np.searchsorted(owner[order], np.arange(len(earlier) + 1)).astype(np.int32)
        matches = pa.ListArray.from_arrays(pa.array(edges), both)
        if not last:
            return pa.record_batch([chunk.column(0), chunk.column(1), matches], names=["row", "text", "matches"])
        begin = both.field("start").to_numpy() + words.first[owner[order]]
        depth = np.zeros(len(words.code) + 1, np.int64)
        np.add.at(depth, begin, 1)
        np.add.at(depth, begin + both.field("length").to_numpy(), -1)
        hits = np.append(0, np.cumsum(np.cumsum(depth[:-1]) > 0))
        return pa.record_batch([chunk.column(0), pa.array(words.counts), pa.array(np.diff(hits[words.first])),
                                matches], names=["row", "n_words", "n_hit", "matches"])

    row = rows.select("row").schema
    schema = (row.add("n_words", "long").add("n_hit", "long") if last else row.add("text", "string"))
    return rows.mapInArrow(per_chunk(search), schema.add(rows.schema["matches"]))
