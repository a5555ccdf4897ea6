"""Periodic runs: stretches of text in which the same few words repeat again and again.

A run of period ``q`` is a stretch whose words equal those ``q`` places on. Every run holds a certain
number of such equal pairs in a row, so it is found from seeds:

* Lags are taken in bands. For each band the overlap that all of its runs are sure to have sets the length
  of the k-grams that are indexed, which is never less than the longest lag of the band.
* Each k-gram and its next occurrence in the same document are a seed on the diagonal of their distance.
  Within a run of period ``q`` the next occurrence is always ``q`` words on, so no other pairs are needed,
  and there are never more seeds than words, however often a k-gram occurs.
* Seeds are taken by lag and place. How far a lag's diagonal is covered tells whether a seed belongs to the
  extension before it or starts a new one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rankframe.llm.arrays import Words, per_chunk, window_codes, without_words, words_of

#: A run is at least so many words long and repeats its period so often.
LEAST_WORDS = 6
LEAST_REPEATS = 4

RUNS = "runs array<struct<start: long, length: long, period: long>>"


def _sure_overlap(lag: int, least: int, repeats: int) -> int:
    """How many pairs of equal words every run with a period of ``lag`` or more has in a row."""
    return min(max(least - q, (repeats - 1) * q) for q in range(lag, max(lag, least) + 1))


def find_runs(words: Words, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """All runs in a chunk of texts as columns text, start (word of the chunk), length and period, in order."""
    counts = words.counts
    row = np.repeat(np.arange(len(counts)), counts)
    left = words.first[row + 1] - np.arange(len(row))
    found = [np.zeros((4, 0), np.int64)]
    shortest = 1
    while len(counts) and counts.max() >= max(least, repeats * shortest):
        overlap = _sure_overlap(shortest, least, repeats)
        long_enough = counts >= max(least, repeats * shortest)
        places = np.flatnonzero(long_enough[row] & (left >= overlap))
        grams = window_codes(words.code, overlap)[places]
        order = np.argsort(grams, kind="stable")
        places, grams = places[order], grams[order]
        at, following = places[:-1], places[1:]
        lag = following - at
        seed = (grams[1:] == grams[:-1]) & (row[at] == row[following]) & (lag >= shortest) & (lag <= overlap)
        found.append(_extensions(at[seed], lag[seed], row, overlap, least, repeats))
        shortest = overlap + 1
    runs = np.concatenate(found, axis=1)
    return runs[:, np.lexsort((runs[3], runs[1]))]


def _extensions(at: np.ndarray, lag: np.ndarray, row: np.ndarray, overlap: int, least: int, repeats: int) -> np.ndarray:
    """The runs that seeds of one k-gram length extend to."""
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    covered = at[:-1] + overlap  # on the diagonal of the seed before
    new = np.ones(len(at), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (row[at[1:]] != row[at[:-1]]) | (at[1:] > covered)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    start, period = at[first], lag[first]
    length = at[last] + overlap + period - start
    runs = np.stack([row[start], start, length, period])
    return runs[:, length >= np.maximum(least, repeats * period)]


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    ``docs`` has ``row`` (any value) and ``text``. Returns ``row``, ``text`` without the repeats and the white
    space after them, ``n_words`` and ``runs``: ``start`` (number of the word, from 0), ``length`` and ``period``,
    by start, then period. The period is the smallest one, and no neighbouring word continues a run. Runs may
    overlap; a word goes if any of them repeats it. A null text has no words and stays null; repeated rows
    are treated one by one.
    """
    def collapse(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(chunk.column("text"))
        row, start, length, period = find_runs(words, least, repeats)
        change = np.zeros(len(words.code) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        text = without_words(chunk.column("text"), words, np.cumsum(change[:-1]) > 0)
        edges = np.searchsorted(row, np.arange(chunk.num_rows + 1)).astype(np.int32)
        fields = [pa.array(start - words.first[row]), pa.array(length), pa.array(period)]
        runs = pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        return pa.record_batch([chunk.column("row"), text, pa.array(words.counts), runs],
                               names=["row", "text", "n_words", "runs"])
    schema = docs.select("row", "text").schema.add("n_words", "long")
    return docs.select("row", "text").mapInArrow(per_chunk(collapse), schema.add(StructType.fromDDL(RUNS)["runs"]))
