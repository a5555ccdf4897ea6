"""Conversation repair, best-fit packing and periodic runs against plain-Python versions.

All texts and turns are made up for these tests.
"""
import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rankframe.llm import best_fit, packing, periodic_runs, queries, turn_repair
from rankframe.llm.arrays import words_of
from rankframe.llm.tokens import tokenizer_file
from rankframe.session import materialize

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


# Periodic runs

def plain_runs(words, least=6, repeats=4):
    """Every lag in turn; of equal stretches the smallest lag stands."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i + q - start
                if length >= max(least, repeats * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_words(rng):
    words = []
    for _ in range(rng.randrange(1, 6)):
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 30))]
        words += part * rng.randrange(1, 8) + part[:rng.randrange(len(part))]
    return words


def test_runs_are_those_of_every_lag():
    rng = random.Random(2)
    texts = [repetitive_words(rng) for _ in range(400)] + [[], ["a"], ["a"] * 5, ["a"] * 6, list("abcdefgh") * 40]
    row, start, length, period = periodic_runs.find_runs(words := words_of(pa.array(map(" ".join, texts))))
    found = defaultdict(list)
    for r, s, n, q in zip(row, start - words.first[row], length, period):
        found[r].append((s, n, q))
    for i, text in enumerate(texts):
        assert found[i] == plain_runs(text), text


@pytest.mark.parametrize("least, repeats", [(1, 3), (20, 5)])
def test_runs_with_other_bounds(least, repeats):
    rng = random.Random(3)
    for _ in range(100):
        text = repetitive_words(rng)
        _, start, length, period = periodic_runs.find_runs(words_of(pa.array([" ".join(text)])), least, repeats)
        assert list(zip(start, length, period)) == plain_runs(text, least, repeats)


def test_collapsed_documents(spark):
    rng = random.Random(4)
    texts = [rng.choice(SPACE).join(repetitive_words(rng)) for _ in range(60)]
    texts += [None, "", " \n ", "a " * 100_000, "x" * 3_000_000 + " y", texts[0]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "b b b b b b b", None), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    want = Counter()
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 100_000, 1)] if text == "a " * 100_000 else plain_runs(words)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        want[(doc_id, len(runs), *(longest or (None,) * 3), longest and 1000 * longest[1] // longest[2],
              hashlib.sha256(lines.encode()).hexdigest(),
              hashlib.sha256(plain_collapse(words, runs).encode()).hexdigest())] += 1
    assert Counter(map(tuple, queries.repeated_runs(docs).collect())) == want
    assert queries.repeated_runs(docs.limit(0)).count() == 0


# Best-fit packing

def fewest_bins(sizes, capacity):
    """By trying every way to fill bins, the largest size first."""
    def fits(left, rooms):
        if not left:
            return True
        return any(fits(left[1:], rooms[:i] + (rooms[i] - left[0],) + rooms[i + 1:])
                   for i in range(len(rooms)) if rooms[i] >= left[0] and rooms[i] not in rooms[:i])
    return next(n for n in itertools.count() if fits(tuple(sorted(sizes, reverse=True)), (capacity,) * n))


def test_bound_never_exceeds_the_fewest_bins():
    rng = random.Random(5)
    met = 0
    for _ in range(300):
        capacity = rng.randrange(5, 40)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randrange(1, 9))]
        bound = best_fit.least_bins(np.bincount(sizes, minlength=capacity + 1), capacity)
        fewest = fewest_bins(sizes, capacity)
        assert bound <= fewest
        met += bound == fewest
    assert met > 270


def test_best_fit_leaves_the_least_room():
    rng = random.Random(6)
    sizes = [rng.randint(1, 60) for _ in range(400)]
    rooms, chosen = [], best_fit.best_fit(sizes, 60)
    for size, at in zip(sizes, chosen):
        fitting = [room for room in rooms if room >= size]
        if at == len(rooms):
            assert not fitting
            rooms.append(60)
        else:
            assert rooms[at] == min(fitting)
        rooms[at] -= size


def test_whole_documents_in_few_sequences(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["word", "日本", "x1"]) for _ in range(rng.randrange(1, 90))) for _ in range(300)]
    texts += [None, "", "word " * 700, texts[0], "word"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "word", "x"), (5, texts[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string").repartition(4)
    pieces = materialize(best_fit.whole_documents(docs, tokenizer_file(), capacity=128), "pieces")
    sequences = materialize(best_fit.pack_whole(pieces, pieces.count(), 128, partition_pieces=60), "sequences")
    plain, want = Tokenizer.from_file(tokenizer_file()), Counter()
    for doc_id, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        edges = [0, *range(len(ids) % 128 or 128, len(ids) + 1, 128)]
        if len(ids) <= 128:
            edges = [0, len(ids)]
        for piece, (a, b) in enumerate(zip(edges, edges[1:])):
            want[doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    found = packing.packed_pieces(sequences).toPandas().astype({"doc_id": object})
    keys = found[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False)
    assert Counter((None if r[0] != r[0] else r[0], *r[1:]) for r in keys) == want
    filled = found.sort_values(["sequence_id", "offset"])
    places = filled.groupby("sequence_id").length
    assert (places.cumsum() - filled.length == filled.offset).all() and places.sum().max() <= 128
    for _, part in found.groupby(found.sequence_id // 2**24):  # each partition is packed on its own
        bound = best_fit.least_bins(np.bincount(part.length, minlength=129), 128)
        assert bound <= part.sequence_id.nunique() <= bound + 1
    nothing = materialize(pieces.limit(0), "nothing")
    assert best_fit.pack_whole(nothing, 0).count() == 0


def test_partitions_with_gaps_exchange_documents(spark):
    # Each pair of 60 and 40 fills a sequence, but a partition may get more of one than of the other.
    pieces = spark.range(2000).selectExpr("if(id % 2 = 0, 60L, 40L) length", "xxhash64(id) draw")
    pieces = materialize(pieces, "lengths")
    sequences = []
    for deals in (1, 4):
        dealt = best_fit.deal_out(pieces, 2000, capacity=100, partition_pieces=100, deals=deals)
        groups = dealt.groupBy("partition").agg({"length": "collect_list"}).collect()
        assert sum(len(g[1]) for g in groups) == 2000
        sequences.append(sum(max(best_fit.best_fit(sorted(g[1], reverse=True), 100)) + 1 for g in groups))
    assert 1000 <= sequences[1] <= sequences[0]


# Conversation repair

def cheapest(roles, faults):
    """By trying all edits with up to two insertions in each gap."""
    best = None
    gaps = ["", "u", "a", "ua", "au", "uu", "aa"]
    choices = []
    for role, fault in zip(roles, faults):
        held = 5 if fault == "t" else 0
        keep = [] if fault in "bd" else [("K", role, held), ("R", "u", held + 1), ("R", "a", held + 1)]
        choices.append([("D", "", 2), *keep])
    for inserted in itertools.product(gaps, repeat=len(roles) + 1):
        for edits in itertools.product(*choices):
            said = inserted[0] + "".join(e[1] + g for e, g in zip(edits, inserted[1:]))
            if re.fullmatch("(s?(ua)+)?", said):
                cost = 5 * sum(map(len, inserted)) + sum(e[2] for e in edits)
                audit = "I" * len(inserted[0]) + "".join(e[0] + "I" * len(g) for e, g in zip(edits, inserted[1:]))
                best = min(best or (cost, audit), (cost, audit))
    return best


def parsed(roles, faults):
    tops = turn_repair.parse(roles, faults)
    return min(tops[x] for x in turn_repair.COMPLETE if x in tops)


def test_repairs_are_the_cheapest():
    for n in range(3):
        for roles in itertools.product("suax", repeat=n):
            for faults in itertools.product(".bt", repeat=n):
                assert parsed("".join(roles), "".join(faults)) == cheapest(roles, faults)
    rng = random.Random(8)
    for _ in range(12):
        roles, faults = ("".join(rng.choice(x) for _ in range(3)) for x in ("suax", ".....bdt"))
        assert parsed(roles, faults) == cheapest(roles, faults)


def plain_faults(turns):
    seen, faults = set(), ""
    for role, text in turns:
        visible = text.strip(SPACE)
        faults += ("b" if not visible else "d" if (role, text) in seen else "." if visible[-1] in ".!?" else "t")
        seen.add((role, text))
    return faults


def plain_report(turns):
    """One pass over a whole conversation, its rows in order."""
    said = [(role or "", text or "") for _, role, text in turns]
    roles = "".join(role[:1] if role[:1] in ("s", "u", "a") else "x" for role, _ in said)
    faults = plain_faults(said)
    cost, audit = parsed(roles, faults)
    kept, due, rows = [], "user", iter(said)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit != "D":
            role = role if edit == "K" else due
            kept.append(f"{role}:{text}")
            due = "assistant" if role[0] == "u" else "user"
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit,
            hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.fixture(scope="module")
def damaged():
    rng = random.Random(9)
    said = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "Well. \n", "Ünique 日本."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    rows = []
    for conversation in [*range(60), None]:
        for turn in range(rng.randrange(1, 9)):
            turn = None if rng.random() < .05 else turn * rng.choice([1, 1, 2])
            rows.append((conversation, turn, rng.choice(roles), rng.choice(said) or None))
    rows += [(100, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(2500) if i % 97]
    return rows + rows[:5]


def test_conversations_are_repaired(spark, damaged):
    turns = spark.createDataFrame([(*r, "x") for r in damaged],
                                  "conv_id long, turn long, role string, text string, place string")
    known = spark.createDataFrame([(r[0],) for r in damaged] + [(999,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in queries.repaired_conversations(turns.repartition(5), known).collect()}
    own = defaultdict(list)
    for conversation, *turn in damaged:
        own[conversation].append(turn)
    for conversation, rows in own.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode(), (r[2] or "").encode()))
        assert found.pop(conversation) == plain_report(rows), rows
    assert found == {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert queries.repaired_conversations(turns.limit(0), known.limit(0)).count() == 0


def test_parts_of_a_conversation_join(spark, damaged):
    turns = spark.createDataFrame(damaged, "conv_id long, turn long, role string, text string")
    numbered = materialize(turn_repair.numbered_turns(turns), "numbered")
    whole, parts = (turn_repair.plan_repairs(numbered, n).toPandas().sort_values("conv_id").reset_index(drop=True)
                    for n in (10_000, 3))
    assert whole.equals(parts)
