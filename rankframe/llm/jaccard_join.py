"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Jaccard distance is a metric, and so is the distance between profiles, which count a set's shingles by
hash class: it never exceeds the number of shingles in which two sets differ. The join uses both:

* Equal shingle sets have distance 0 and are joined first, as one class.
* Pivots open regions. Two sets within the radius share a shingle among the rarest few of each. Of the sets that
  hold one such shingle the smallest set code is the pivot, and a pivot's region has the sets of all its shingles,
  so that any two similar sets meet in one.
  Distances are computed from each set to its pivots only, not between all members: first between the
  profiles, then, where those allow a link, between the sets themselves.
* Members within the radius of the pivot are linked through it. Where others remain, the region's members
  are compared in a second round, each only with those whose distance to the pivot is so similar that the
  triangle inequality allows a link, and only if nothing links the two yet. A comparison that links two sets
  spares those between what they belong to. A region too large for one task is divided, and its sets are
  copied, so that every two parts still meet.

That finds the groups. Two similar sets are always in one group, so all links are found by comparing the
sets within each group, again in parts that meet two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rankframe.llm.arrays import mix, per_chunk, row_chunks, window_codes, words_of
from rankframe.llm.components import connected_components
from rankframe.session import discard, materialize

#: Counters of the shingle frequencies that order shingles from rare to common.
FREQUENCY_CLASSES = 1 << 16
PROFILE_CLASSES = 256
#: Sets of one region that a task compares with each other at a time.
REGION_PART = 4096
#: Shingles of one group's sets that a task compares with each other at a time.
GROUP_PART_SHINGLES = 1 << 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle codes of all texts, sorted within each, and where each text's begin.

    A text with fewer than ``size`` words has one shingle of all its words; one without words has none.
    """
    words = words_of(texts, lower=True)
    counts = words.counts
    shingles = np.maximum(counts - size + 1, 0)
    codes = window_codes(words.code, size)
    row = np.repeat(np.arange(len(counts)), shingles)
    at = words.first[row] + np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    codes = codes[at] if len(at) else np.zeros(0, np.uint64)
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        row = np.append(row, short)
        whole = window_codes(words.code, length)
        codes = np.append(codes, mix(whole[words.first[short]] + np.uint64(length)) if len(short) else whole[:0])
    order = np.lexsort((codes, row))
    row, codes = row[order], codes[order]
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (codes[1:] != codes[:-1])
    row, codes = row[new], codes[new]
    return codes, np.searchsorted(row, np.arange(len(counts) + 1))


def set_codes(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit code for each whole set."""
    sums = np.append(np.uint64(0), np.cumsum(mix(codes + np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def shingle_frequencies(docs: DataFrame, size: int, classes: int = FREQUENCY_CLASSES) -> np.ndarray:
    """How many sets of all documents hold a shingle of each hash class."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes, np.int64)
        for batch in batches:
            for chunk in row_chunks(batch, "text"):
                codes, _ = shingle_sets(chunk.column(0), size)
                total += np.bincount((codes % np.uint64(classes)).astype(np.int64), minlength=classes)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["class", "n"])
    table = docs.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n")).toPandas()
    result = np.zeros(classes, np.int64)
    result[table.iloc[:, 0]] = table.iloc[:, 1]
    return result


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's set code, set size and rarest shingles: so many that similar sets share one."""
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, size))

    def prefix(chunk: pa.RecordBatch) -> pa.RecordBatch:
        codes, first = shingle_sets(chunk.column("text"), size)
        counts = np.diff(first)
        row = np.repeat(np.arange(len(counts)), counts)
        common = frequencies.value[(codes % np.uint64(FREQUENCY_CLASSES)).astype(np.int64)]
        ordered = codes[np.lexsort((codes, common, row))]
        most = np.where(counts > 0, counts - -(-counts * percent // 100) + 1, 0)
        place = np.arange(len(codes)) - first[row]
        edges = np.append(0, np.cumsum(most)).astype(np.int32)
        rare = pa.ListArray.from_arrays(pa.array(edges), pa.array(ordered[place < most[row]].view(np.int64)))
        profile = np.bincount(row * PROFILE_CLASSES + (codes >> np.uint64(56)).astype(np.int64),
                              minlength=len(counts) * PROFILE_CLASSES).astype(np.uint8)
        profiles = [x.tobytes() for x in profile.reshape(-1, PROFILE_CLASSES)]
        return pa.record_batch([chunk.column("doc_id"), chunk.column("key"), pa.array(counts),
                                pa.array(set_codes(codes, first).view(np.int64)), rare, pa.array(profiles, pa.binary())],
                               names=["doc_id", "key", "n_shingles", "set", "rare", "profile"])
    return docs.mapInArrow(per_chunk(prefix), "doc_id long, key long, n_shingles long, set long, rare array<long>, "
                                              "profile binary")


def _profiles(column: pa.Array) -> np.ndarray:
    """A profile column as a table of counts. They are kept modulo 256 and compared on that circle."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, PROFILE_CLASSES)


def _apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Distance of profiles: at most the number of shingles that only one of two sets holds."""
    difference = left - right
    return np.minimum(difference, -difference).sum(axis=1, dtype=np.int64)


def _pivot_distances(stars: DataFrame, classes: DataFrame) -> DataFrame:
    """Profile distance of each pivot ``a`` and set ``b``, with both set sizes."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _apart(_profiles(batch.column(4)), _profiles(batch.column(5)))
            yield pa.record_batch([*batch.columns[:4], pa.array(apart)], names=[*batch.schema.names[:4], "apart"])
    side = lambda x: classes.select(F.col("set").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                                    F.col("profile").alias(f"profile_{x}"))
    return (stars.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "profile_a", "profile_b")
            .mapInArrow(measure, "a long, b long, n_a long, n_b long, apart long"))


def _stored_sets(docs: DataFrame, classes: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """The shingle codes of each set in ``pairs``, read from one of its documents."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    sources = classes.select("set", "key").join(wanted, "set")

    def read(chunk: pa.RecordBatch) -> pa.RecordBatch:
        codes, first = shingle_sets(chunk.column("text"), size)
        values = [codes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        same = set_codes(codes, first).view(np.int64) == chunk.column("set").to_numpy()
        return pa.record_batch([chunk.column("set"), pa.array(values, pa.binary())],
                               names=["set", "codes"]).filter(pa.array(same))
    return (docs.join(sources, "key").select("set", "text")
            .mapInArrow(per_chunk(read), "set long, codes binary").dropDuplicates(["set"]))


def _similar(docs: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose shingle sets are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                if len(left) > len(right):
                    left, right = right, left
                at = np.minimum(np.searchsorted(right, left), len(right) - 1)
                shared = int((right[at] == left).sum())
                linked.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    sets = materialize(_stored_sets(docs, classes, pairs, size), "sets")
    found = (pairs.join(sets.select(F.col("set").alias("a"), F.col("codes").alias("left")), "a")
             .join(sets.select(F.col("set").alias("b"), F.col("codes").alias("right")), "b")
             .select("a", "b", "left", "right").mapInArrow(verify, "a long, b long"))
    found = materialize(found, "links")
    discard(sets)
    return found


def _region_links(docs: DataFrame, classes: DataFrame, regions: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between similar sets of a region that nothing links yet, as few as join what belongs together.

    ``regions`` has ``pivot``, ``parts``, ``set``, ``n_shingles``, ``apart`` (from the pivot), ``root``
    and ``profile``. Each two of a region's parts make one group, so no group exceeds two parts.
    """
    cells = (regions.withColumn("part", F.pmod(F.xxhash64("set"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))

    def near(i: int, sizes: np.ndarray, apart: np.ndarray, group: np.ndarray, profile: np.ndarray) -> np.ndarray:
        """The sets after ``i`` in another group that the distances to the pivot and the profiles allow to be similar."""
        end = np.searchsorted(apart[i + 1:], apart[i] + (100 - percent) * (sizes[i] + sizes.max()) / (100 + percent), "right")
        found = np.arange(i + 1, i + 1 + end)
        found = found[group[found] != group[i]]
        most = (100 - percent) * (sizes[i] + sizes[found])
        found = found[(apart[found] - apart[i]) * (100 + percent) <= most]
        most = (100 - percent) * (sizes[i] + sizes[found])
        return found[_apart(profile[found], profile[i]) * (100 + percent) <= most]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only the sets of a cell that have a possible partner there."""
        for table in _groups(batches):
            measures = [table.column(c).to_numpy() for c in ("n_shingles", "apart", "root")]
            profile, partner = _profiles(table.column("profile")), np.zeros(table.num_rows, bool)
            for i in range(table.num_rows - 1):
                found = near(i, *measures, profile)
                partner[found] = True
                partner[i] |= len(found) > 0
            yield from table.filter(pa.array(partner)).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            sizes, apart, root, code = (table.column(c).to_numpy() for c in ("n_shingles", "apart", "root", "set"))
            profile = _profiles(table.column("profile"))
            codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint64)
            distinct, ids = np.unique(codes, return_inverse=True)
            first = np.append(0, np.cumsum(sizes))
            held = np.zeros(len(distinct), np.int32)
            group, links = np.unique(root, return_inverse=True)[1], []
            for i in range(len(code) - 1):
                held[ids[first[i]:first[i + 1]]] = 1
                for j in near(i, sizes, apart, group, profile):
                    if group[j] != group[i]:
                        shared = int(held[ids[first[j]:first[j + 1]]].sum())
                        if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                            group[group == group[j]] = group[i]
                            links.append((code[i], code[j]))
                held[ids[first[i]:first[i + 1]]] = 0
            if links:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition("pivot", "low", "high").sortWithinPartitions("pivot", "low", "high", "apart")
    cells = cells.select("pivot", "low", "high", "set", "n_shingles", "apart", "root", "profile")
    chosen = materialize(dealt(cells).mapInArrow(choose, cells.schema), "partners")
    sets = materialize(_stored_sets(docs, classes, chosen.select(F.col("set").alias("a"), F.col("set").alias("b")), size),
                       "sets")
    found = materialize(dealt(chosen.join(sets, "set").select(*cells.columns, "codes"))
                        .mapInArrow(compare, "a long, b long").distinct(), "links")
    discard(chosen, sets)
    return found


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with the same first three columns in a sorted stream, one table each."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in range(3)])
        cuts = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
        if last is not None and batch.num_rows and (keys[:, 0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(np.append(0, cuts), np.append(cuts, batch.num_rows)):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
        if batch.num_rows:
            last = keys[:, -1]
    if held:
        yield pa.Table.from_batches(held)


def _shared_with_later(ids: np.ndarray, first: np.ndarray, i: int, end: int, held: np.ndarray) -> np.ndarray:
    """How many members set ``i`` shares with each of the sets after it, up to ``end``."""
    own = ids[first[i]:first[i + 1]]
    held[own] = 1
    shared = np.add.reduceat(held[ids[first[i + 1]:first[end]]], first[i + 1:end] - first[i + 1])
    held[own] = 0
    return shared


def _linked_rows(docs: DataFrame, classes: DataFrame, members: DataFrame, roots: DataFrame, size: int,
                 percent: int) -> DataFrame:
    """For each ``set`` with links, the ``n_links`` rows that hold another, similar set.

    Sets are compared by size, and only with those whose size allows a link.
    """
    sets = materialize(_stored_sets(docs, classes, roots.select(F.col("node").alias("a"), F.col("root").alias("b")),
                                    size), "sets")
    rows = members.groupBy("set").agg(F.count("*").alias("rows"))
    placed = (sets.join(roots.withColumnRenamed("node", "set"), "set", "left").join(rows, "set")
              .withColumn("root", F.coalesce("root", "set")).withColumn("n", F.length("codes") / 8))
    parts = placed.groupBy("root").agg(F.ceil(F.sum("n") / GROUP_PART_SHINGLES).cast("int").alias("parts"))
    cells = (placed.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("set"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "n", "part", "set", "rows", "codes"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            sizes, part, rows = (table.column(c).to_numpy().astype(np.int64) for c in ("n", "part", "rows"))
            codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint64)
            distinct, ids = np.unique(codes, return_inverse=True)
            held = np.zeros(len(distinct), np.int32)
            first = np.append(0, np.cumsum(sizes))
            across = table.column("low")[0] != table.column("high")[0]
            ends = np.searchsorted(percent * sizes, 100 * sizes, side="right")
            linked = np.zeros(len(sizes), np.int64)
            for i in np.flatnonzero(ends > np.arange(len(sizes)) + 1):
                later = slice(i + 1, ends[i])
                shared = _shared_with_later(ids, first, i, ends[i], held)
                similar = 100 * shared >= percent * (sizes[i] + sizes[later] - shared)
                if across:  # two sets of one part meet where that part is alone
                    similar &= part[later] != part[i]
                linked[i] += rows[later][similar].sum()
                linked[later] += rows[i] * similar
            yield pa.record_batch([table.column("set").combine_chunks(), pa.array(linked)], names=["set", "n_links"])
    return (cells.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high", "n")
            .mapInArrow(count, "set long, n_links long"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, count_links: bool = False) -> DataFrame:
    """Group documents that chains of similar ones link.

    Two documents link when their sets of ``size``-word shingles (A-Z as a-z) share ``percent`` per cent
    of their union or more. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group. A document without words, a null text too, stays alone. Rows that repeat a
    ``doc_id`` are judged each by its own text; a null ``doc_id`` joins groups but names none.

    ``count_links`` adds ``n_links``, the number of other rows that link to a document directly.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    docs = docs.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))  # finds a set's text again
    members = materialize(_prefixes(docs, size, percent), "prefixes")
    rare = members.select(F.explode("rare").alias("shingle"), "set")
    pivots = (rare.groupBy("shingle").agg(F.min("set").alias("pivot"), F.max("set").alias("last"))
              .where("pivot < last").drop("last"))
    regions = rare.join(pivots, "shingle").where("pivot <> set").select(F.col("pivot").alias("a"), F.col("set").alias("b"))
    regions = materialize(regions.distinct(), "regions")
    held = regions.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    classes = materialize(members.join(held, "set").groupBy("set").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"),
        F.first("profile").alias("profile")), "classes")

    stars = materialize(_pivot_distances(regions, classes), "distances")
    discard(regions)
    possible = stars.where((100 + percent) * F.col("apart") <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
    links = _similar(docs, classes, possible.select("a", "b"), size, percent)
    roots = connected_components(links)
    discard(links)

    root = F.coalesce("root", "set")
    placed = (stars.select(F.col("a").alias("pivot"), F.col("b").alias("set"), F.col("n_b").alias("n_shingles"), "apart")
              .join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", root))
    parts = F.greatest(F.count("*") / REGION_PART, F.sum("n_shingles") / GROUP_PART_SHINGLES)
    unsettled = (placed.groupBy("pivot").agg(F.ceil(parts).cast("int").alias("parts"), F.min("root").alias("r"),
                                             F.max("root").alias("s")).where("r < s").select("pivot", "parts"))
    unsettled = materialize(placed.join(unsettled, "pivot").join(classes.select("set", "profile"), "set"), "unsettled")
    close = _region_links(docs, classes, unsettled, size, percent)
    discard(stars, unsettled)
    if not close.isEmpty():
        first, roots = roots, connected_components(roots.toDF("a", "b").unionByName(close))
        discard(first)

    rooted = members.drop("key", "rare", "profile").join(roots.withColumnRenamed("node", "set"), "set", "left")
    rooted = rooted.withColumn("root", root)
    least = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    result = ["doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
              .otherwise(F.col("doc_id")).alias("component_id")]
    if count_links:
        worded = members.where("n_shingles > 0")
        copies = worded.groupBy("set").agg((F.count("*") - 1).alias("n_links")).where("n_links > 0")
        linked = copies.unionByName(_linked_rows(docs, classes, worded, roots, size, percent))
        linked = linked.groupBy("set").agg(F.sum("n_links").alias("n_links"))
        rooted = rooted.join(linked, "set", "left")
        result.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return rooted.join(least, "root", "left").select(result)
