"""Repair of conversations whose turns are damaged, by the cheapest edits that restore the order of roles.

A conversation may open with a system turn, and then alternates between user and assistant, the assistant
last; it may also be empty. That grammar is parsed as a generalised LR parser does: all readings of the turns
so far are kept at once, as tops of a graph-structured stack. Besides shifting a turn as it stands, each
step may delete it, give it the role that is due, or insert a turn, each at a price. A pair of user and
assistant is reduced as soon as it is complete, so that one symbol tells all that a stack allows next; equal
tops are merged, and the smaller (cost, edits) stays. Edits are letters in the order of the turns: Delete, Insert,
Keep, Rerole.

Only the first letter of each role and the turn's fault matter to the parser. They are gathered into strings of
bounded length. Each is parsed on its own from every top that the turns before may have left, and a
conversation joins the results, so that even a very long one is parsed in many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rankframe.operators.ranking import rank_within_groups
from rankframe.session import materialize

#: Turns that are parsed as one string.
PART_TURNS = 1000

#: What a stack top becomes with the next turn, by the first letter of its role; a complete pair is reduced.
SHIFTS = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("pairs", "u"): "user",
          ("user", "a"): "pairs"}
#: The role that is due at each top; only a system turn is optional.
DUE = {"start": "user", "system": "user", "pairs": "user", "user": "assistant"}
COMPLETE = ("start", "pairs")
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: Added to the cost of a turn that breaks off and is not deleted.
TRUNCATED_COST = 5
IN_ORDER = {"su", "ua", "au"}

PLAN = "conv_id long, roles string, faults string, illegal long, cost long, edits string"
TURNS = "conv_id long, place long, step long, edit string, role string"
DIGESTS = "conv_id long, sha256 string"

Tops = dict[str, tuple[int, str]]


def _offer(tops: Tops, top: str, cost: int, edits: str) -> bool:
    """Merge a reading into ``tops``; tells whether it is the best one with that top."""
    better = top not in tops or (cost, edits) < tops[top]
    if better:
        tops[top] = (cost, edits)
    return better


def _with_insertions(tops: Tops) -> Tops:
    """Add what insertions reach: any number of turns, each with the role that is due."""
    waiting = list(tops)
    while waiting:
        top = waiting.pop()
        cost, edits = tops[top]
        following = SHIFTS[top, DUE[top][0]]
        if _offer(tops, following, cost + COSTS["I"], edits + "I"):
            waiting.append(following)
    return tops


def parse(roles: str, faults: str, top: str = "start") -> Tops:
    """The cheapest readings of some turns after ``top``, by the top they leave.

    ``roles`` has the first letter of each role and ``faults`` its fault: ``b``\\ lank, ``d``\\ uplicate,
    ``t``\\ runcated or ``.`` for none. Blank and duplicate turns must go.
    """
    tops = _with_insertions({top: (0, "")})
    for role, fault in zip(roles, faults):
        following: Tops = {}
        for top, (cost, edits) in tops.items():
            _offer(following, top, cost + COSTS["D"], edits + "D")
            if fault in "bd":
                continue
            held = cost + (TRUNCATED_COST if fault == "t" else 0)
            if (top, role) in SHIFTS:
                _offer(following, SHIFTS[top, role], held, edits + "K")
            _offer(following, SHIFTS[top, DUE[top][0]], held + COSTS["R"], edits + "R")
        tops = _with_insertions(following)
    return tops


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with ``place``, from 1 within the conversation, and ``fault``.

    Turns are in order of ``turn``, nulls first, then role and text. A turn's first fault counts: ``b`` for a text
    of white space only, ``d`` for a role and text that the conversation had before, ``t`` for a text that does not
    end in a full stop, exclamation or question mark. Null roles and texts count as empty.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = materialize(rank_within_groups(rows, ["conv_id"], ["turn", "role", "text"], "place", as_type="long"), "turns")
    same = ["conv_id", "role", F.md5("text").alias("text_key")]
    first = rows.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col("place") > F.col("first"), "d")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("."))
    held = rows.withColumn("text_key", F.md5("text")).alias("a")
    match = ((F.col("a.conv_id").eqNullSafe(F.col("b.conv_id"))) & (F.col("a.role") == F.col("b.role"))
             & (F.col("a.text_key") == F.col("b.text_key")))
    return held.join(first.alias("b"), match, "left").select("a.conv_id", "turn", "a.role", "text", "place",
                                                             fault.alias("fault"))


def plan_repairs(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The cheapest edits of each conversation in ``turns``, as :func:`numbered_turns` gives them.

    Returns ``conv_id``, the conversation's ``roles`` (first letters) and ``faults``, one letter for each turn,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and ``edits``. Among equally cheap
    edits the first in ASCII order stand.
    """
    letter = F.substring("role", 1, 1)
    mark = F.struct("place", F.when(letter.isin("s", "u", "a"), letter).otherwise("x").alias("role"), "fault")
    marks = F.array_sort(F.collect_list(mark))
    parts = (turns.groupBy("conv_id", F.floor((F.col("place") - 1) / part_turns).alias("part"))
             .agg(marks.alias("marks"))
             .select("conv_id", "part", F.array_join("marks.role", "").alias("roles"),
                     F.array_join("marks.fault", "").alias("faults")))

    def parse_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for row in batch.to_pylist():
                entered = DUE if row["part"] else ("start",)
                paths.append([(before, after, cost, edits) for before in entered
                              for after, (cost, edits) in parse(row["roles"], row["faults"], before).items()])
            fields = ["before", "after", "cost", "edits"]
            column = pa.array([[dict(zip(fields, x)) for x in part] for part in paths], pa.list_(pa.struct(
                [("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])))
            yield pa.record_batch([*batch.columns, column], names=[*batch.schema.names, "paths"])

    def join_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for conversation, own in groupby(rows, itemgetter("conv_id")):
            roles, faults, tops = [], [], {"start": (0, "")}
            for row in own:
                roles.append(row["roles"])
                faults.append(row["faults"])
                following: Tops = {}
                for path in row["paths"]:
                    if path["before"] in tops:
                        cost, edits = tops[path["before"]]
                        _offer(following, path["after"], cost + path["cost"], edits + path["edits"])
                tops = following
            roles = "".join(roles)
            cost, edits = min(tops[x] for x in COMPLETE if x in tops)
            yield {"conv_id": conversation, "roles": roles, "faults": "".join(faults), "cost": cost, "edits": edits,
                   "illegal": sum(a + b not in IN_ORDER for a, b in zip(roles, roles[1:]))}

    path = "array<struct<before: string, after: string, cost: long, edits: string>>"
    parsed = parts.mapInArrow(parse_parts, f"conv_id long, part long, roles string, faults string, paths {path}")
    return (parsed.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(_streamed(join_parts, PLAN), PLAN))


def _streamed(function: Callable[[Iterator[dict]], Iterator[dict]], schema: str):
    """A ``mapInArrow`` function that turns the stream of a partition's rows into other rows."""
    types = {"long": pa.int64(), "string": pa.string()}
    fields = pa.schema([(name, types[kind]) for name, kind in (x.split() for x in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = function(row for batch in batches for row in batch.to_pylist())
        while block := list(islice(done, 1000)):
            yield pa.RecordBatch.from_pylist(block, fields)
    return run


def _edited(plans: Iterator[dict]) -> Iterator[dict]:
    """The turns that stand after the edits; ``step`` orders those inserted after the turn at ``place``."""
    for plan in plans:
        top, place, step = "start", 0, 0
        for edit in plan["edits"]:
            place, step = (place, step + 1) if edit == "I" else (place + 1, 0)
            if edit != "D":
                role = None if edit == "K" else DUE[top]
                top = SHIFTS[top, role[0] if role else plan["roles"][place - 1]]
                yield {"conv_id": plan["conv_id"], "place": place, "step": step, "edit": edit, "role": role}


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place``, ``step``, ``edit``, ``role`` and ``text``.

    They are in order of ``place`` and ``step``. ``turns`` and ``plans`` are those of :func:`numbered_turns` and
    :func:`plan_repairs`. Inserted turns have an empty text.
    """
    edits = plans.select("conv_id", "roles", "edits").mapInArrow(_streamed(_edited, TURNS), TURNS).alias("e")
    match = (F.col("e.conv_id").eqNullSafe(F.col("t.conv_id")) & (F.col("e.place") == F.col("t.place"))
             & (F.col("edit") != "I"))
    return edits.join(turns.alias("t"), match, "left").select(
        "e.conv_id", "e.place", "step", "edit", F.coalesce("e.role", "t.role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """For each conversation the SHA-256 of its repaired turns, ``role:text`` joined by line feeds.

    The turns of a conversation are read as a stream, so it needs no more memory than some of them.
    """
    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        for conversation, said in groupby(rows, itemgetter("conv_id")):
            total = hashlib.sha256()
            for i, row in enumerate(said):
                total.update(f"{chr(10) if i else ''}{row['role']}:{row['text']}".encode())
            yield {"conv_id": conversation, "sha256": total.hexdigest()}
    return (turns.select("conv_id", "place", "step", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "place", "step").mapInArrow(_streamed(digest, DIGESTS), DIGESTS))
