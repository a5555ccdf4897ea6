"""Each corpus operator against a plain-Python version, on small texts with odd cases.

All texts are made up for these tests.
"""
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankframe.llm import (chat, components, decontamination, jaccard_join, language, licenses, packing, quality,
                           repeats, token_files, url_rules)
from rankframe.llm.tokens import encoder, tokenizer_file
from rankframe.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text(rng, n, words=400):
    return " ".join(rng.choice(["Ab", "é", "x1", "no", "日本"]) + str(rng.randrange(words)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, repeated words, one long text, blanks, nulls and a repeated row."""
    rng = random.Random(5)
    base = text(rng, 300)
    words = base.split()
    passage = text(rng, 70)
    texts = [base, base, base.upper(), " ".join(words[:150] + ["new"] + words[151:]), " ".join(words[:290]),
             "\n".join([text(rng, 30), passage, text(rng, 25)]), text(rng, 40) + "  " + passage,
             passage, " ".join(passage.split()[:49]), None, "", " \t\n ", "one", "One", "one two", "a " * 300,
             text(rng, 12_000, 10**6), "line same\nline same\n\n" + text(rng, 12) + " #*", text(rng, 8) * 9]
    for _ in range(25):  # chains of ever more changes
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    made = [(i * 3, t, "en", f"src{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    return made + [made[4], (None, base, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoder_gives_the_ids_of_whole_texts():
    path = tokenizer_file()
    rng = random.Random(1)
    parts = [" ", "\n", "a", "B", "'", "s", ".", "é", "1", " ", "　", "\t", "ll", "日", "\x1c", "\x85", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(15))) for _ in range(3000)] + [None]
    ids, first = encoder(path).encode(pa.array(texts, pa.string()))
    plain = Tokenizer.from_file(path)
    for i, t in enumerate(texts):
        assert ids[first[i]:first[i + 1]].tolist() == plain.encode(t or "", add_special_tokens=False).ids


def test_added_tokens_keep_their_ids():
    texts = ["a <|endoftext|> b", "<|endof", "text|>", "<|endoftext|>a<|endoftext|><|endoftext|>  \n<|endoftext|>"]
    ids, first = encoder(tokenizer_file()).encode(pa.array(texts))
    assert ids[:first[1]].tolist() == [64, 220, 50256, 275]
    plain = Tokenizer.from_file(tokenizer_file())
    assert ids.tolist() == [i for t in texts for i in plain.encode(t, add_special_tokens=False).ids]


def _ids(t, end):
    return Tokenizer.from_file(tokenizer_file()).encode(t or "", add_special_tokens=False).ids + [end]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_holds_every_token_once(docs, rows, nothing):
    path = tokenizer_file()
    pieces = packing.cut_documents(docs, path, capacity=128)
    packed = packing.pack(pieces, pieces.count(), capacity=128, group_pieces=50).toPandas()
    for doc_id, t in {(r[0], r[1]) for r in rows if r[0] not in (None, 12)}:
        mine = packed[packed.doc_id == doc_id].sort_values("start")
        found = packing.piece_ids(pa.chunked_array([pa.array(map(bytes, mine.tokens))]), mine.length.sum()).tolist()
        assert found == _ids(t, 0) and set(mine.doc_tokens) == {len(found)}
    filled = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (filled.cumsum() - packed.length == packed.offset).all() and filled.sum().max() <= 128
    assert packing.pack_table(nothing, path).count() == 0


def test_pieces_without_an_id_are_dealt_to_all_groups(spark):
    docs = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("same").alias("text"))
    packed = packing.pack(packing.cut_documents(docs, tokenizer_file()), 2000, group_pieces=200)
    sizes = [r["count"] for r in packed.groupBy(F.shiftright("sequence_id", 32)).count().collect()]
    assert len(sizes) == 10 and sum(sizes) == 2000 and max(sizes) < 400


def test_packed_sequences_hold_the_ids(docs, rows):
    sequences = packing.pack_table(docs, tokenizer_file()).collect()
    found = Counter()
    for s in sequences:
        ids = np.frombuffer(s["tokens"], f"<u{s['id_bytes']}")
        held = sum(p["length"] for p in s["pieces"])
        assert len(ids) == (held if held.bit_count() == 1 else packing.SEQUENCE_TOKENS) and not ids[held:].any()
        for p in s["pieces"]:
            found[p["doc_id"], p["start"], _crc(ids[p["offset"]:p["offset"] + p["length"]])] += 1
    want = Counter()
    for doc_id, t, *_ in rows:
        ids = _ids(t, 0)
        want.update((doc_id, i, _crc(ids[i:i + 1024])) for i in range(0, len(ids), 1024))
    assert found == want
    listed = packing.packed_pieces(docs.sparkSession.createDataFrame(sequences, packing.SEQUENCE_SCHEMA))
    assert Counter((r["doc_id"], r["start"], r["ids_crc32"]) for r in listed.collect()) == want


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(3)
    sizes = [rng.randint(1, 50) for _ in range(500)]
    free, plain = [], []
    for size in sizes:
        at = next((i for i, room in enumerate(free) if room >= size), len(free))
        free[at:at + 1] = [(free[at] if at < len(free) else 50) - size]
        plain.append(at)
    assert packing.first_fit(sizes, 50) == plain
    assert packing.first_fit([], 50) == []


def test_token_files_round_trip(spark, docs, rows, nothing):
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_file())
    back = token_files.with_checksum(token_files.read_token_files(spark, path)).collect()
    before = 0
    for row, (doc_id, t) in zip(sorted(back, key=lambda r: r["start"]),
                                sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0))):
        ids = _ids(t, 2)
        assert tuple(row) == (doc_id, before, len(ids), _crc(ids))
        before += len(ids)
    empty = scratch_path(spark, "tokens")
    token_files.write_token_files(nothing, empty, tokenizer_file())
    assert token_files.with_checksum(token_files.read_token_files(spark, empty)).count() == 0


def _shingles(t, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size, percent, part", [(3, 90, 4096), (5, 80, 4096), (3, 90, 2)])
def test_similar_groups(docs, rows, nothing, monkeypatch, size, percent, part):
    monkeypatch.setattr(jaccard_join, "REGION_PART", part)
    sets = [(r[0], _shingles(r[1], size)) for r in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(sets[i][0] for i in range(len(sets)) if group[i] == g and sets[i][0] is not None) for g in group}
    want = Counter((d, len(s), least[g]) for (d, s), g in zip(sets, group))
    assert Counter(map(tuple, jaccard_join.similar_groups(docs, size, percent).collect())) == want
    assert jaccard_join.similar_groups(nothing).count() == 0


@pytest.mark.parametrize("shingles", [1 << 20, 500])
def test_every_link_of_a_group_counts(docs, rows, nothing, monkeypatch, shingles):
    monkeypatch.setattr(jaccard_join, "GROUP_PART_SHINGLES", shingles)
    sets = [(r[0], _shingles(r[1], 3)) for r in rows]
    want = Counter((d, sum(100 * len(a & b) >= 90 * len(a | b) for _, b in sets) - 1 if a else 0) for d, a in sets)
    found = jaccard_join.similar_groups(docs, 3, 90, count_links=True)
    assert Counter((r["doc_id"], r["n_links"]) for r in found.collect()) == want
    assert jaccard_join.similar_groups(nothing, count_links=True).count() == 0


def test_connected_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(500, 501), (501, 500), (700, 700), (None, 3)], "a long, b long"))
    found = dict(map(tuple, components.connected_components(links).collect()))
    assert found == {i: 1 for i in range(2, 201)} | {501: 500}


def test_repeated_passages(docs, rows, nothing):
    cut = repeats.remove_repeats(docs.select(F.col("doc_id").alias("row"), "doc_id", "text")).collect()
    first, want = {}, Counter()
    for doc_id, t, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = WORD.findall(t or "")
        covered = [False] * len(words)
        for i in range(len(words) - 49 if doc_id is not None else 0):
            if first.setdefault(tuple(words[i:i + 50]), doc_id) < doc_id:
                covered[i:i + 50] = [True] * 50
        want[doc_id, len(words), sum(covered), " ".join(w for w, c in zip(words, covered) if not c), t is None] += 1
    assert Counter((r["row"], r["n_words"], r["n_removed"], " ".join(WORD.findall(r["text"] or "")),
                    r["text"] is None) for r in cut) == want
    assert repeats.remove_repeats(nothing.select(F.col("doc_id").alias("row"), "doc_id", "text")).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_matches(spark, docs, rows, nothing, block_bytes):
    words = rows[5][1].split()
    items = [("a", " ".join(words[20:45])), ("b", "ONE, two!"), ("c", None), ("d", "..."), ("a", "x1"),
             ("e", " ".join(words[40:49]) + " other words here"), (None, rows[7][1])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = Counter()
    for doc_id, t, *_ in rows:
        mine, hit, found = split(t), set(), set()
        for item, other in items:
            other = split(other)
            n = min(10, len(other))
            for window in {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else ():
                for i in range(len(mine) - n + 1):
                    if tuple(mine[i:i + n]) == window:
                        hit.update(range(i, i + n))
                        found.add(item)
        want[doc_id, len(mine), len(hit), frozenset(found)] += 1
    given = docs.select(F.col("doc_id").alias("row"), "text")
    matches = decontamination.find_matches(given, benchmark, block_bytes=block_bytes)
    assert Counter((r["row"], r["n_words"], r["n_hit"], frozenset(m["item_id"] for m in r["matches"]))
                   for r in matches.collect()) == want
    longest = matches.where("row = 15").first()["matches"]
    assert (0, 25) in {(m["item_start"], m["length"]) for m in longest if m["item_id"] == "a"}
    no_items = decontamination.find_matches(given, benchmark.limit(0))
    assert no_items.where("n_hit > 0").count() == 0 and no_items.count() == len(rows)
    assert decontamination.find_matches(nothing.select(F.col("doc_id").alias("row"), "text"), benchmark).count() == 0


def test_quality_measures(docs, rows, nothing):
    want = Counter()
    for doc_id, t, *_ in rows:
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")),
             len(lines) - len(set(lines)), len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words)] += 1
    judged = quality.judge(docs)
    assert Counter(tuple(r)[:7] for r in judged.select("doc_id", "quality.*").collect()) == want
    assert set(judged.columns) == {*docs.columns, "quality"}
    assert quality.judge(nothing).count() == 0


def test_a_bad_host_loses_all_its_documents(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good if i % 20 else "short", f"host{i % 7}") for i in range(700)]
    rows += [(1000 + i, "short" if i % 10 else good, "bad") for i in range(100)] + [(2000, "short", "new"), (2001, good, "new")]
    kept = {r["doc_id"]: r["quality"]["kept"] for r in quality.judge(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(kept[i] for i in kept if 1000 <= i < 2000)
    assert kept[2001] and all(kept[i] for i in range(700) if i % 20)


def test_chat_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "\\<s\\>", "<", "", None, "[[INST]", "<</SYS>>\\", "[/ROLE]x[END]", "é\n"]
    rows = [(c, t, role, texts[(c * 5 + t) % len(texts)]) for c in range(9)
            for t, role in enumerate(["system", "user", "assistant", "user", "assistant"][c % 2:])]
    rows += [(50, 0, "user", "a"), (50, 1, "user", "b"), (51, 0, "to[/ROLE]ol", "x"), (52, 0, None, None),
             (53, None, "user", "same"), (53, None, "user", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    assert set(found) == {r[0] for r in rows}
    for conversation, row in found.items():
        mine = [(role or "", t or "") for c, _, role, t in rows if c == conversation]
        learned = "".join(t for role, t in mine if role == "assistant")
        assert tuple(row)[1:5] == (len(mine), hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in mine).encode()).hexdigest(),
                                   len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row["in_order"] == (conversation < 50)
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_url_rules(spark):
    urls = {"http://a.Example.org/es/x": "example.org/es/", "https://org/": "org/", "http://x.org": None,
            "http://example.org/en/12?q": "example.org/en/1", "http://myexample.org/es/": "org/", "x": None, "": None,
            None: None, "http://a.com/fr/": "com/fr/", "http://a.com/de/#x": "com/de/", "http://com.net/fr/": None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_rules.judge_urls(pages).collect()}
    assert [found[i]["rule"] for i in range(len(urls))] == list(urls.values())
    assert all(r["verdict"] == url_rules.RULES.get(r["rule"], "allow") for r in found.values())
    assert (found[0]["host"], found[0]["path"], found[7]["host"]) == ("a.example.org", "/es/x", "")
    assert url_rules.judge_urls(pages.limit(0)).count() == 0
    assert url_rules.judge_urls(pages, {}, "block").where("verdict = 'block'").count() == len(urls)


def test_license_sentences(spark, nothing):
    full = licenses.SENTENCES["mit-grant"].replace(" ", "\n") + " " + licenses.SENTENCES["mit-notice"].upper()
    texts = {full: ["MIT"], "Title.\nlicensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"], None: [], "": [],
             "It is not released under the MIT License today": [],
             "Released under the MIT License. Released under the MIT License.": ["MIT", "MIT"]}
    grant, endorse = licenses.SENTENCES["bsd-grant"], licenses.SENTENCES["bsd-endorse"]
    texts |= {f"{grant}\n3. {endorse.replace('{name}', name)}": ["BSD-3-Clause"]
              for name in ("the copyright holder", "the University", "Example, Inc.")}
    texts |= {f"{grant} {endorse.replace('{name}', 'x, inc. ' * 60)}": ["BSD-3-Clause"],
              f"{grant} {endorse.replace('{name}', chr(10) * 2)}": ["BSD-2-Clause"], grant: ["BSD-2-Clause"]}
    for name, key in [("LGPL-2.1-or-later", "lgpl21-free"), ("AGPL-3.0-or-later", "agpl-free"), ("ISC", "isc-grant"),
                      ("MPL-2.0", "mpl2-header"), ("Unlicense", "unlicense")]:
        texts[licenses.SENTENCES[key].replace("{name}", "library")] = [name]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    found = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in licenses.find_licenses(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
    assert licenses.find_licenses(nothing).count() == 0


def test_language_by_text_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.pmod("doc_id", F.lit(4)) == 0
    model = language.train_letters(docs.where(~held_out), most=100)
    given = docs.where(held_out).select("text", F.lit(None).cast("string").alias("declared"), "source", "lang",
                                        F.lit(None).cast("string").alias("host"))
    assert language.identify(given, model).agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_language_from_other_evidence(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).where("lang in ('de', 'en')")
    model = language.train_letters(docs)
    known = docs.select("doc_id", "text", F.col("lang").alias("declared"),
                        F.concat_ws(".", F.lit("a"), "lang", F.lit("test")).alias("host"), F.lit(1).alias("suffix"))
    extra = spark.createDataFrame([(-1, None, "de-AT", None, 1), (-2, "", None, "b.de.test", 1), (-3, None, None, None, 1)],
                                  "doc_id long, text string, declared string, host string, suffix int")
    found = language.identify(known.union(extra), model)
    got = {r["doc_id"]: r["language"] for r in found.where("doc_id < 0").collect()}
    assert (got[-1], got[-2]) == ("de", "de") and got[-3] in ("de", "en")
    assert found.where("suffix <> 1").count() == 0
    assert language.identify(known.limit(0), model).count() == 0
    assert language.identify(known, language.train_letters(docs.limit(0))).where("language is null").count() == known.count()


def test_rows_without_an_id_link_others(spark):
    words = text(random.Random(8), 100, 10**6).split()
    changed = lambda places: " ".join("new" if i in places else w for i, w in enumerate(words))
    made = [(1, changed([])), (None, changed([20, 40])), (3, changed([20, 40, 60, 80]))]
    found = jaccard_join.similar_groups(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {1}
    found = jaccard_join.similar_groups(spark.createDataFrame(made[::2], "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {1, 3}


def test_hosts_are_shrunk_as_far_as_the_prior_says(spark):
    made = [(host, i < failed) for host, failed in (("a", 44), ("b", 56)) for i in range(100)]
    rows = spark.createDataFrame(made, "source string, failed boolean")
    rows = rows.select("source", F.struct(F.col("failed").alias("base_failed")).alias("quality"))
    weight = 0.25 / (0.06 ** 2 - 0.25 / 100) - 1  # more than the size of a host
    found = {r["host"]: r["failure_rate"] for r in quality.host_failures(rows).collect()}
    assert found == pytest.approx({h: (n + weight / 2) / (100 + weight) for h, n in (("a", 44), ("b", 56))})


def test_markup_that_is_never_closed(spark):
    pages = {"<html class=x lang=de><p>1 < 2</p><!-- a --> b": ("  1 < 2   b", "de"), "a<script>b": ("a ", None),
             "a<!--" * 200_000: ("a ", None), "<html " * 200_000: (" ", None), "<" * 500_000: ("<" * 500_000, None),
             "a<b" * 200_000: ("a ", None), "": ("", None)}
    rows = [(i, "http://h.example/", html) for i, html in enumerate(pages)]
    found = language.page_rows(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: (r["text"], r["declared"]) for r in found} == dict(enumerate(pages.values()))
