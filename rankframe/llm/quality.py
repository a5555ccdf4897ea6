"""Quality rules for documents and for the hosts they come from, in DataFrame functions only.

A document fails by itself when it has too few words or repeats itself too much. A host is judged by the
share of its documents that fail, shrunk towards the share that is usual among hosts: a beta prior fitted
to all hosts stands for that, so a host with few documents is judged mostly by the others. All documents
of a host with a high shrunk share go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rankframe.session import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8
#: Shrunk share of failing documents from which on a whole host is rejected.
MAX_HOST_FAILURES = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(places: Column, length: int) -> Column:
    """How many words the windows of ``length`` words at the sorted ``places`` cover together."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-length).alias("last"))
    return F.aggregate(places, start, lambda done, at: F.struct(
        (done.words + F.least(at - done.last, F.lit(length))).alias("words"), at.alias("last")), lambda x: x.words)


def repeated_words(words: Column, length: int = REPEAT_WORDS) -> Column:
    """Words that lie in a window of ``length`` words found twice or more in the array ``words``.

    Windows are compared by 64-bit hashes. Only a text with a repeated window has its windows sorted.
    """
    def windows(codes: Column) -> Column:
        ends = F.sequence(F.lit(1), F.size(codes) - length + 1)
        return F.when(F.size(codes) >= length, F.transform(ends, lambda i: F.xxhash64(F.slice(codes, i, length))))

    def places(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda s: F.array_sort(F.transform(F.filter(s, lambda x, j: (
            (F.get(s, j - 1).h == x.h) & (j > 0)) | F.coalesce(F.get(s, j + 1).h == x.h, F.lit(False))),
            lambda x: x.i)))

    repeated = lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                                     _covered(places(hashes), length)).otherwise(F.lit(0))
    found = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda codes: _let(windows(codes), repeated))
    return F.coalesce(found, F.lit(0)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of ``text`` and ``base_failed`` to ``docs``, in one struct column ``quality``.

    Words are runs of characters other than ASCII white space. A null text has none of anything.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x09-\x0D\x20]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x09-\x0D\x20]"))
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                            repeated_words(w).alias("n_repeat_words")))
    repeats = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    measured = docs.withColumn("quality", F.struct(
        counts.alias("counts"), F.length(F.regexp_replace(text, r"[\x09-\x0D\x20]+", "")).cast("long").alias("chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("symbols"),
        repeats.cast("long").alias("lines")))
    part = F.col("quality")
    failed = (part.counts.n_words < MIN_WORDS) | (
        100 * part.counts.n_repeat_words > MAX_REPEATED_PERCENT * part.counts.n_words)
    return measured.withColumn("quality", F.struct(
        part.counts.n_words.alias("n_words"), part.chars.alias("word_chars"), part.symbols.alias("n_symbols"),
        part.lines.alias("n_dup_lines"), part.counts.n_repeat_words.alias("n_repeat_words"),
        failed.alias("base_failed")))


def host_failures(measured: DataFrame, host: str = "source") -> DataFrame:
    """Each host's documents, failures and shrunk failure rate.

    The beta prior has the mean and variance of the hosts' rates, less the variance that chance alone
    gives them. Where nothing is left of that, or there is one host only, the prior weighs as much as an
    average host. Documents without a host are judged by themselves only.
    """
    hosts = (measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count("*").alias("n"), F.sum(F.col("quality.base_failed").cast("long")).alias("failed")))
    rate = F.col("failed") / F.col("n")
    total = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("n")).alias("few"),
                      F.avg("n").alias("size")).first()
    mean = total["mean"] or 0.0
    spread = mean * (1 - mean)
    between = (total["variance"] or 0.0) - spread * (total["few"] or 0.0)
    weight = spread / between - 1 if between > 0 else total["size"] or 1.0
    return hosts.withColumn("failure_rate", (F.col("failed") + weight * mean) / (F.col("n") + weight))


def judge(docs: DataFrame, host: str = "source", most: float = MAX_HOST_FAILURES,
          keep_text: bool = True) -> DataFrame:
    """Add ``quality`` to ``docs``: the measures, ``base_failed``, the host's ``failure_rate`` and ``kept``.

    Measured documents are written once and read for both the hosts' rates and the result. Repeated rows
    count and are judged one by one; other columns stay as they are, but for ``text`` without ``keep_text``.
    """
    measured = measure(docs)
    measured = materialize(measured if keep_text else measured.drop("text"), "quality")
    hosts = materialize(host_failures(measured, host).select("host", "failure_rate"), "hosts")
    joined = measured.select(F.struct("*").alias("row")).join(hosts, F.col(f"row.{host}") == F.col("host"), "left")
    kept = ~F.col("row.quality.base_failed") & (F.coalesce("failure_rate", F.lit(0.0)) <= most)
    return joined.select(*(F.col("row")[c].alias(c) for c in measured.columns if c != "quality"),
                         F.struct("row.quality.*", "failure_rate", kept.alias("kept")).alias("quality"))
