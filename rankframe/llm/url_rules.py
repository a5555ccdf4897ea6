"""URL rules in a sorted array of digests.

The 64-bit digests of all rules lie sorted in one file and their full strings in another. Each Python
worker maps both into memory, so all workers of a machine share one copy. A URL is looked up by binary
search for every string that could be its rule, and a found digest counts only if the stored string is
the same, so that collisions cannot decide.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

#: Verdicts by host (and all its subdomains) with the start of the path; the longest fitting rule wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
DEFAULT_VERDICT = "allow"


def write_index(rules: dict[str, str], folder: str) -> list[str]:
    """Write the rule files to ``folder``: digests, string offsets, strings. Returns their paths."""
    texts = sorted((xxhash.xxh64_intdigest(r), f"{verdict} {r}".encode()) for r, verdict in rules.items())
    name = os.path.join(folder, f"url-rules-{uuid.uuid4().hex[:12]}")
    np.save(f"{name}.digests.npy", np.array([d for d, _ in texts], np.uint64))
    np.save(f"{name}.offsets.npy", np.cumsum([0, *(len(t) for _, t in texts)], dtype=np.int64))
    np.save(f"{name}.strings.npy", np.frombuffer(b"".join(t for _, t in texts) or b" ", np.uint8))
    return [f"{name}.{part}.npy" for part in ("digests", "offsets", "strings")]


class RuleIndex:
    """The mapped files of :func:`write_index`."""

    def __init__(self, paths: tuple[str, ...]):
        self.digests, self.offsets, self.strings = (np.load(p, mmap_mode="r") for p in paths)
        starts = [self.text(i).partition(" ")[2] for i in range(len(self.digests))]
        self.path_lengths = sorted({len(s) - s.index("/") for s in starts}, reverse=True)

    def text(self, i: int) -> str:
        return self.strings[self.offsets[i]:self.offsets[i + 1]].tobytes().decode()

    def candidates(self, host: str, path: str) -> list[str]:
        """All strings that could be a rule for the URL."""
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))]
        paths = {path[:n] for n in self.path_lengths if n <= len(path)}
        return [h + p for h in hosts for p in paths]

    def find(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str | None]]:
        """The longest rule of each URL and its verdict, or neither."""
        wanted = [self.candidates(h, p) for h, p in zip(hosts, paths)]
        flat = [c for candidates in wanted for c in candidates]
        owner = np.repeat(np.arange(len(wanted)), [len(c) for c in wanted])
        found: list[tuple[str | None, str | None]] = [(None, None)] * len(wanted)
        if not flat or not len(self.digests):
            return found
        digests = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat))
        left, right = (np.searchsorted(self.digests, digests, side=s) for s in ("left", "right"))
        for i in np.flatnonzero(right > left):
            for at in range(left[i], right[i]):
                verdict, _, rule = self.text(at).partition(" ")
                if rule == flat[i] and len(rule) > len(found[owner[i]][0] or ""):
                    found[owner[i]] = (rule, verdict)
        return found


@lru_cache(maxsize=4)
def _index(names: tuple[str, ...]) -> RuleIndex:
    return RuleIndex(tuple(SparkFiles.get(n) for n in names))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages`` (``page_id``, ``url``).

    The host is what follows the first ``://`` up to a slash, question mark or hash sign, A-Z as a-z; the
    path is what follows up to a question mark or hash sign. Both are empty for a null URL and one
    without ``://``. A URL that no rule fits has no rule and the default verdict. Rows are judged one by
    one. The rules come from the caller's memory, which bounds the files that every machine gets.
    """
    paths = write_index(rules, tempfile.mkdtemp(prefix="rankframe-"))
    for path in paths:
        pages.sparkSession.sparkContext.addFile(path)
    names = tuple(os.path.basename(p) for p in paths)

    def judge(batches):
        for batch in batches:
            found = _index(names).find(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            rule, verdict = (pa.array([x[i] for x in found], pa.string()) for i in (0, 1))
            yield pa.record_batch([*batch.columns, rule, verdict.fill_null(default)],
                                  names=[*batch.schema.names, "rule", "verdict"])
    rest = F.when(F.instr("url", "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
            .mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string"))
