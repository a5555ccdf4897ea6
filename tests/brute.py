"""Plain-Python versions of the rules, used to check the Spark plans row by row."""

import math
import re

SPLITS = ("train", "vali", "test")


def reason(row, width=136):
    label, feats, split = row["label"], row["features"], row["split"]
    if label is None or not 0 <= label <= 4:
        return "label"
    if feats is None:
        return "features_null"
    if len(feats) != width:
        return "width"
    if any(v is None or math.isnan(v) or math.isinf(v) for v in feats):
        return "value"
    s = None if split is None else split.strip().lower()
    if s not in SPLITS:
        return "split"
    return None


def current(rows, width=136, as_of=None):
    best = {}
    for r in rows:
        if as_of is not None and r["judged_at"] > as_of:
            continue
        if reason(r, width) is not None:
            continue
        key = (r["qid"], r["doc_id"])
        rank = (r["judged_at"], r["judgment_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, dict(r, split=r["split"].strip().lower()))
    return {k: v[1] for k, v in best.items()}


def max_abs(docs):
    width = len(next(iter(docs))["features"])
    return [max(abs(d["features"][j]) for d in docs) for j in range(width)]


def scaled(features, stats):
    return [v / m if m != 0 else v for v, m in zip(features, stats)]


def score(features, stats, w):
    x = [1.0] + scaled(features, stats)
    total = x[0] * w[0]
    for k in range(1, len(w)):
        total += x[k] * w[k]
    return total


def positional(docs, scores, k=5):
    """docs: list of (doc_id, label); scores: doc_id -> score."""
    n = len(docs)
    ideal = {d: i + 1 for i, (d, _) in enumerate(sorted(docs, key=lambda t: (t[1], t[0])))}
    ranked = sorted(docs, key=lambda t: (scores[t[0]], t[0]))
    disc = lambda r: max(1.0, math.log2(r))
    dcg = sum((n - ideal[d] + 1) / disc(r) for r, (d, _) in enumerate(ranked[:k], 1))
    idcg = sum((n - i + 1) / disc(i) for i in range(1, min(k, n) + 1))
    return dcg / idcg


def graded(docs, scores, k=5):
    ranked = sorted(docs, key=lambda t: (-scores[t[0]], t[0]))
    ideal = sorted(docs, key=lambda t: (-t[1], t[0]))
    g = lambda lab: 2.0 ** lab - 1
    dcg = sum(g(l) / math.log2(r + 1) for r, (_, l) in enumerate(ranked[:k], 1))
    idcg = sum(g(l) / math.log2(r + 1) for r, (_, l) in enumerate(ideal[:k], 1))
    return dcg / idcg if idcg > 0 else 0.0


def listwise_gradient(queries, w):
    """queries: list of lists of (label, x)."""
    grad = [0.0] * len(w)
    loss = 0.0
    for docs in queries:
        if len(docs) < 2:
            continue
        z = [sum(a * b for a, b in zip(x, w)) for _, x in docs]
        mz, my = max(z), max(l for l, _ in docs)
        ez = [math.exp(v - mz) for v in z]
        ey = [math.exp(l - my) for l, _ in docs]
        sz, sy = sum(ez), sum(ey)
        for (l, x), a, b, zz in zip(docs, ez, ey, z):
            pz, py = a / sz, b / sy
            loss -= py * (zz - mz - math.log(sz))
            for j in range(len(w)):
                grad[j] += x[j] * (pz - py)
    return loss, grad


_CAND_NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def candidates(lines):
    """lines: list of (line_id, value) -> kept {line_id: (qid, doc, values)}, reasons."""
    split = {}
    reasons = {}
    for lid, v in lines:
        parts = v.rstrip("#").split("#")
        if len(parts) != 2:
            reasons[lid] = "line"
        else:
            split[lid] = parts
    bad = {q for q, p in split.values() if len(p.rstrip(":").split(":")) != 2}
    kept = {}
    for lid, (q, p) in split.items():
        if q in bad:
            reasons[lid] = "query"
            continue
        d, vals = p.rstrip(":").split(":")
        kept[lid] = (q, d, [float(x) for x in vals.rstrip(",").split(",")])
    return kept, reasons


def letor(lines):
    """lines: (line_id, file, value) -> list of dicts qid, doc_id, label, features, file."""
    parsed = []
    width = 0
    for lid, f, v in sorted(lines):
        body = re.sub(r"#.*$", "", v.replace("\r", ""), flags=re.S).strip()
        if not body:
            continue
        tok = body.split()
        pairs = {int(t.split(":")[0]): float(t.split(":")[1]) for t in tok[2:]}
        width = max([width] + list(pairs))
        parsed.append((lid, f, int(tok[0]), int(tok[1][4:]), pairs, len(tok) - 2))
    seen = {}
    out = []
    for lid, f, label, qid, pairs, n_pairs in parsed:
        pos = seen.get(qid, 0)
        seen[qid] = pos + 1
        out.append({"qid": qid, "doc_id": pos, "label": label, "file": f, "n_pairs": n_pairs,
                    "features": [pairs.get(i, 0.0) for i in range(1, width + 1)]})
    return out


def rankings(lines):
    """lines: (line_id, value) -> list of (line_id, qid, name, ids) with identical lines once."""
    first = {}
    for lid, v in sorted(lines):
        first.setdefault(v, lid)
    out = []
    for v, lid in first.items():
        qid, body = v.split("\t")
        for name, ids in re.findall(r"([^=\[\]{}\t, ][^=\[\]{}\t,]*)=\[([^\]]*)\]", body):
            out.append((lid, int(qid), name, [int(x) for x in ids.split(", ")] if ids else []))
    return out
