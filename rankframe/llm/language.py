"""Language identification from all evidence on a text.

Bayes' rule joins four kinds of evidence: how likely the text's letters are in each language, the language
that the markup declares, the last label of the address, and which languages its host publishes in. The
last three are learned from all given rows by grouped sums of what the texts alone suggest. A host's
shares are smoothed towards those of the domain above it, these towards the address suffix, and these
towards all rows, so rare hosts borrow from their surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from rankframe.llm.arrays import per_chunk, row_chunks, text_bytes
from rankframe.session import materialize

#: Labelled texts from which each language's letter statistics come, about so many at most.
TRAINING_TEXTS = 2000
TRIGRAM_CLASSES = 1 << 16
#: Neighbouring trigrams repeat each other's evidence; this share of it counts.
TEXT_WEIGHT = 0.2
#: Rows that the level above counts for when it smooths a level.
PRIOR_ROWS = 5.0


@dataclass
class LetterModel:
    """Languages and the log probability of each trigram class in each."""

    languages: list[str]
    weights: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash classes of all three-byte windows, A-Z as a-z, and where each text's windows end."""
    data, offsets = text_bytes(texts)
    data = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data).astype(np.uint32)
    padded = np.append(data, np.zeros(2, np.uint32))
    codes = padded[:-2] | (padded[1:-1] << 8) | (padded[2:] << 16)
    return (codes * np.uint32(2654435761)) >> np.uint32(16), offsets


def train_letters(labelled: DataFrame, most: int = TRAINING_TEXTS) -> LetterModel:
    """Letter statistics from ``labelled`` (``text``, ``lang``), about ``most`` texts per language at most.

    Each language gives a random share of its texts, taken where they lie.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    shares = {lang: min(1.0, most / n) for lang, n in labelled.groupBy("lang").count().collect()}
    sample = labelled.sampleBy("lang", shares, seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for chunk in row_chunks(batch, "text"):
                codes, offsets = _trigrams(chunk.column("text"))
                for lang, a, b in zip(chunk.column("lang").to_pylist(), offsets[:-1], offsets[1:]):
                    total = sums.setdefault(lang, np.zeros(TRIGRAM_CLASSES, np.int64))
                    np.add.at(total, codes[a:b], 1)
        for lang, total in sums.items():
            held = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(held), pa.string()), pa.array(held), pa.array(total[held])],
                                  names=["lang", "trigram", "n"])
    counts = sample.mapInArrow(count, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), TRIGRAM_CLASSES), 0.5)
    np.add.at(table, (counts["lang"].map(languages.index).to_numpy(int), counts["trigram"].to_numpy(int)),
              counts["n"].to_numpy(float))
    return LetterModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def text_shares(rows: DataFrame, model: LetterModel) -> DataFrame:
    """Replace ``text`` by ``shares``: each language's probability from the text alone.

    A text without letters, a null one too, gives all languages the same share.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model.weights)
    others = [c for c in rows.columns if c != "text"]

    def score(chunk: pa.RecordBatch) -> pa.RecordBatch:
        codes, offsets = _trigrams(chunk.column("text"))
        sums = (np.append(0.0, np.cumsum(w[codes], dtype=np.float64))[offsets] for w in shared.value)
        scores = np.diff(np.stack(list(sums)), axis=1) * TEXT_WEIGHT
        shares = np.exp(scores - scores.max(axis=0))
        # No text is proof: a little stays for every language, so that other evidence can speak.
        shares = 0.999 * shares / shares.sum(axis=0) + 0.001 / len(shares)
        edges = np.arange(chunk.num_rows + 1, dtype=np.int32) * len(shares)
        lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(shares.T.ravel()))
        return pa.record_batch([*(chunk.column(c) for c in others), lists], names=[*others, "shares"])
    schema = rows.select(others).schema.add("shares", ArrayType(DoubleType()))
    return rows.select(*others, "text").mapInArrow(per_chunk(score), schema)


def _sums(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Per value of ``key`` the sum of each language's shares."""
    sums = [F.sum(F.col("shares")[i]) for i in range(n)]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.array(*sums).alias(f"{key}_sums"))


def _smooth(sums: Column, above: Column) -> Column:
    """Shares from sums, the level ``above`` counting for ``PRIOR_ROWS`` rows; without sums, that level."""
    total = F.aggregate(sums, F.lit(0.0), lambda a, x: a + x)
    shares = F.zip_with(sums, above, lambda x, p: (F.greatest(x, F.lit(0.0)) + PRIOR_ROWS * p) / (total + PRIOR_ROWS))
    return F.coalesce(shares, above)


def identify(rows: DataFrame, model: LetterModel) -> DataFrame:
    """Add ``language``, its ``probability`` and ``text_language`` (by the text alone) to ``rows``.

    ``rows`` has ``text``, ``declared`` (a language code from the markup), ``host`` (labels joined by
    dots) and any others; ``text`` is left out of the result. Evidence that is null is not used, so a row
    without any gets the languages' overall shares. Rows are judged one by one; a row's own text does not
    count in its host's shares. Without any labelled language, all results are null.
    """
    n = len(model.languages)
    if not n:
        return rows.drop("text").withColumns({"language": F.lit(None).cast("string"), "text_language": F.lit(
            None).cast("string"), "probability": F.lit(None).cast("double")})
    others = [c for c in rows.columns if c != "text"]
    label = F.lower(F.col("host"))
    placed = rows.select(F.struct(*others).alias("row"), "text", "declared", "host").withColumns({
        "declared": F.lower(F.regexp_extract("declared", r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1)), "host": label,
        "domain": F.when(F.instr(label, ".") > 0, F.regexp_replace(label, r"^[^.]*\.", "")),
        "suffix": F.when(F.instr(label, ".") > 0, F.substring_index(label, ".", -1))})
    judged = materialize(text_shares(placed, model), "languages")
    overall = judged.agg(*(F.avg(F.col("shares")[i]) for i in range(n))).first()
    everywhere = F.array(*(F.lit(x if x is not None else 1 / n) for x in overall))
    result = judged
    for key in ("declared", "suffix", "domain", "host"):
        result = result.join(_sums(judged, key, n), key, "left")
    own = F.zip_with("host_sums", "shares", lambda a, b: a - b)
    levels = [F.col("suffix_sums"), F.col("domain_sums"), own]
    prior = reduce(lambda above, sums: _smooth(sums, above), levels, everywhere)
    # How much more often a declaration comes with a language than that language comes at all.
    declared = F.zip_with(_smooth(F.col("declared_sums"), everywhere), everywhere, lambda a, b: a / b)
    text = F.col("shares")
    joint = F.zip_with(F.zip_with(text, prior, lambda a, b: a * b), declared, lambda a, b: a * b)
    result = result.withColumn("joint", joint)
    total = F.aggregate("joint", F.lit(0.0), lambda a, x: a + x)
    names = F.array(*map(F.lit, model.languages))
    best = lambda shares: F.element_at(names, F.array_position(shares, F.array_max(shares)).cast("int"))
    return result.select(*(F.col("row")[c].alias(c) for c in others), best(F.col("joint")).alias("language"),
                         (F.array_max("joint") / total).alias("probability"), best(text).alias("text_language"))


def page_rows(pages: DataFrame) -> DataFrame:
    """``page_id``, ``text``, ``declared`` and ``host`` of web pages (``page_id``, ``url``, ``html``).

    As in browsers, a comment, script, style sheet or tag that is never closed hides the rest of the page,
    and a ``<`` before anything but a letter, ``/``, ``!`` or ``?`` is text.
    """
    hidden = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[a-z/!?][^>]*(?:>|\z)"
    host = F.regexp_extract("url", r"^[^:/?#]*://([^/?#:]*)", 1)
    declared = F.regexp_extract(F.regexp_extract("html", r"(?i)<html\b[^>]*", 0), r"""(?i)\slang\s*=\s*["']?([\w-]+)""", 1)
    blank = lambda c: F.when(c != "", c)
    return pages.select("page_id", F.regexp_replace("html", hidden, " ").alias("text"),
                        blank(declared).alias("declared"), blank(host).alias("host"))
