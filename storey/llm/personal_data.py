"""Personal data in texts: patterns, and a skip-chain conditional random field on top.

Patterns find e-mail and IP addresses, card and phone numbers.  The field
labels the other numbers of every text by their shape: neighbours in the text
share a potential, and so do distant numbers that end in the same digits or are
written alike.  Loopy message passing makes their labels agree.  So a phone
number is found without its country code too, all the more where the text also
has the full number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
#: Documents that the field's weights are fitted on.
SAMPLE = 5000
#: Posterior that a number needs to be added, and final digits that tie two numbers.
SURE, TAIL = 0.9, 7
#: Potential between numbers written alike; weak, as order numbers are written alike too.
ALIKE = 0.5
#: Entries of a number's shape.
WIDTH = 33

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
#: Every number pattern stays within such a run.
_RUN = re.compile(r"\+?[0-9][0-9+\x20().-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_OTHER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9])*")
#: Country code of a phone number and what parts it from the rest.
_ABROAD = re.compile(r"\+[0-9]{1,3}[\x20().-]+")
#: Dates and spans of years, which are written like phone numbers.
_DATE = re.compile(r"(?:1[0-9]|20)[0-9]{2}([-.\x20])[01]?[0-9]\1[0-3]?[0-9](?![0-9])|[0-3]?[0-9]([-.\x20])[0-3]?[0-9]\2(?:1[0-9]|20)[0-9]{2}(?![0-9])|(?:1[0-9]|20)[0-9]{2}[-\x20]{1,2}(?:1[0-9]|20)[0-9]{2}$")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _valid(kind: int, text: str) -> bool:
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Spans ``(start, kind, end)`` that the patterns find, sorted, and the number runs of the text."""
    spans, runs = [], []
    at = text.find("@")
    done = 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        m = _EMAIL.match(text, start) if start < at else None
        if m:
            spans.append((start, 0, m.end()))
        done = m.end() if m else at
        at = text.find("@", max(done, at + 1))
    m = _DIGIT.search(text)
    while m:
        start = m.start() - (m.start() > 0 and text[m.start() - 1] == "+")
        end = _RUN.match(text, start).end()
        runs.append((start, end))
        if end - start >= 7:
            for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
                spans += [(f.start(), kind, f.end()) for f in pattern.finditer(text, start, end) if _valid(kind, f[0])]
        m = _DIGIT.search(text, end)
    return sorted(spans), runs


def _mentions(text: str, spans: list, runs: list) -> list[tuple[int, int, int]]:
    """Base spans and the numbers between them as ``(start, end, label)``; label 0 is none."""
    base = [(a, b, kind + 1) for a, kind, b in spans]
    taken = sorted((a, b) for a, _, b in spans)
    out, k = list(base), 0
    for start, end in runs:
        for m in _OTHER.finditer(text, start, end):
            while k < len(taken) and taken[k][1] <= m.start():
                k += 1
            if len(_digits(m[0])) >= TAIL and not (k < len(taken) and taken[k][0] < m.end()):
                out.append((m.start(), m.end(), 0))
    return sorted(out)


def _features(text: str, start: int, end: int) -> np.ndarray:
    """Shape of a number, without the marks that decide its kind."""
    body = text[start:end].lstrip("+")
    x = np.zeros(WIDTH)
    x[min(len(_digits(body)), 20)] = 1
    x[21:26] = [c in body for c in " .-("] + [body[:1] == "0"]
    x[26 + min(len(re.findall("[0-9]+", body)), 5)] = 1
    x[31] = text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()
    x[32] = 1
    return x


def _possible(text: str) -> list[bool]:
    """Labels that a number without a pattern can have: none, card or phone."""
    digits = _digits(text)
    return [True, False, False, _valid(2, text), TAIL <= len(digits) <= 15 and not _DATE.match(text)]


def _shares(x: np.ndarray, possible: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """Probability of each possible label by shape alone."""
    z = np.where(possible, x @ shape, -np.inf)
    p = np.exp(z - z.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def _alone(text: str, start: int, end: int, weights: dict) -> np.ndarray:
    """Log probability of each label for a number that no pattern found.

    The shape weights tell how often a pattern finds such a number.  Divided by
    how often it finds a number of that kind, this gives how often it is one.
    """
    p = _shares(_features(text, start, end), np.array(_possible(text[start:end])), weights["shape"]) / weights["found"]
    p[1:] /= max(p[1:].sum(), 1.0)
    p[0] = 1 - p[1:].sum()
    return np.log(np.maximum(p, 1e-3 * (np.array(_possible(text[start:end])) + 1e-6)))


def _field(text: str, mentions: list, weights: dict) -> np.ndarray:
    """Posterior label distribution of each mention by loopy belief propagation."""
    n, k = len(mentions), len(KINDS) + 1
    unary = np.full((n, k), -20.0)
    edges = [(i, i + 1, 0) for i in range(n - 1)]
    first: dict[str, int] = {}
    alike: dict[str, int] = {}
    repeats: dict[int, list[int]] = {}
    for i, (a, b, label) in enumerate(mentions):
        if label:  # found by its pattern
            unary[i, label] = 0.0
        else:
            unary[i] = _alone(text, a, b, weights)
        tail = _digits(text[a:b])[-TAIL:]
        if label == 1 or len(tail) < TAIL:
            continue
        if tail in first:
            edges.append((first[tail], i, 1))
        one = first.setdefault(tail, i)
        if not label:
            repeats.setdefault(one, []).append(i)
        layout = _DIGIT.sub("0", text[a:b])[-TAIL - 2 :]
        if layout in alike and one == i:
            edges.append((alike[layout], i, 2))
        alike[layout] = i
    for same in repeats.values():  # a number says no more about its kind when it is repeated
        unary[same] /= len(same)
    ends = np.array([(a, b) for a, b, _ in edges] + [(b, a) for a, b, _ in edges], int).reshape(-1, 2)
    tables = np.array([weights["chain"], np.eye(k) * weights["skip"], np.eye(k) * ALIKE])
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    kinds = np.array([e[2] for e in edges] + [e[2] + 3 for e in edges], int)
    messages, back = np.zeros((len(ends), k)), (np.arange(len(ends)) + len(edges)) % max(len(ends), 1)
    for _ in range(15):
        belief = unary.copy()
        np.add.at(belief, ends[:, 1], messages)
        z = belief[ends[:, 0]] - messages[back]
        new = np.stack([np.logaddexp.reduce(z + tables[kinds, :, label], axis=1) for label in range(k)], axis=1)
        messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
    belief = unary.copy()
    np.add.at(belief, ends[:, 1], messages)
    p = np.exp(belief - belief.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def find(text: str, weights: dict) -> tuple[list, list]:
    """Base spans of a text, and all its spans with those that the field adds."""
    base, runs = pattern_spans(text)
    mentions = _mentions(text, base, runs)
    if all(label for _, _, label in mentions):
        return base, base
    posterior = _field(text, mentions, weights)
    added = [(a, int(p[1:].argmax()), b) for (a, b, label), p in zip(mentions, posterior) if not label and p[1:].max() >= SURE]
    return base, sorted(base + added)


def _training_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each shape, pair of neighbours and pair of repeated numbers has which labels, in one row."""
    k = len(KINDS) + 1
    shapes: Counter = Counter()
    chain, ties = np.zeros((k, k), np.int64), [0, 0]
    for batch in batches:
        for text in batch.column("text").to_pylist():
            found = _mentions(text, *pattern_spans(text))
            last: dict[str, int] = {}
            for i, (a, b, label) in enumerate(found):
                shapes[_features(text, a, b).astype(np.uint8).tobytes(), label] += 1
                if label == 4:  # without its country code, as it is written within the country
                    home = _ABROAD.sub("0", text[a:b])
                    shapes[_features(home, 0, len(home)).astype(np.uint8).tobytes(), label] += 1
                if i:
                    chain[found[i - 1][2], label] += 1
                tail = _digits(text[a:b])[-TAIL:]
                if label > 1 and last.get(tail, 0) > 1:  # both confirmed by a pattern
                    ties[label != last[tail]] += 1
                last[tail] = label
    rows = sorted(shapes.items())
    columns = [b"".join(x for (x, _), _ in rows), [label for (_, label), _ in rows], [n for _, n in rows], chain.ravel().tolist(), ties]
    yield pa.RecordBatch.from_arrays([pa.array([c]) if isinstance(c, bytes) else pa.array([c], pa.list_(pa.int64())) for c in columns], ["shapes", "labels", "counts", "chain", "ties"])


def train(docs: DataFrame, *, sample: int = SAMPLE, seed: int = 5) -> dict:
    """Weights of the field, fitted piece by piece on about ``sample`` documents whose labels are the pattern spans.

    The shape weights are a softmax trained by gradient descent; the chain
    and skip potentials are log ratios of label pairs, with prior counts.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"), F.xxhash64("doc_id", F.lit(seed)).alias("h")).where("text is not null")
    share = min(1.0, sample / max(docs.count(), 1))
    picked = texts.where(F.pmod("h", F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    rows = picked.mapInArrow(_training_counts, "shapes binary, labels array<long>, counts array<long>, chain array<long>, ties array<long>").collect()
    k = len(KINDS) + 1
    chain, (same, other) = np.ones((k, k)), (50.0, 1.0)
    shapes: Counter = Counter()
    for r in rows:
        chain += np.reshape(r.chain, (k, k))
        same, other = same + r.ties[0], other + r.ties[1]
        for i, (label, n) in enumerate(zip(r.labels, r.counts)):
            shapes[bytes(r.shapes[i * WIDTH : (i + 1) * WIDTH]), label] += n
    weights, found = np.zeros((WIDTH, k)), np.ones(k)
    if shapes:
        keys = sorted(shapes)
        x = np.frombuffer(b"".join(key for key, _ in keys), np.uint8).reshape(-1, WIDTH).astype(float)
        y, n = np.eye(k)[[label for _, label in keys]], np.array([[shapes[key]] for key in keys], float)
        for _ in range(300):
            z = x @ weights
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            weights -= 1.0 * (x.T @ (n * (p - y)) / n.sum() + 0.003 * weights)
        for kind in (3, 4):
            own = y[:, kind] > 0
            if own.any():
                found[kind] = np.average(_shares(x[own], np.arange(k) % kind == 0, weights)[:, kind], weights=n[own, 0])
    chain = np.log(chain / chain.sum(axis=1, keepdims=True) / (chain.sum(axis=0) / chain.sum()))
    return {"shape": weights, "found": found, "chain": 0.25 * chain, "skip": float(np.log(same / other))}


def _spans(weights: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        join = lambda spans: ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                found = [find(t or "", weights) for t in batch.column("text").slice(k, 500).to_pylist()]
                counts = [pa.array([sum(s[1] == kind for s in base) for base, _ in found], pa.int64()) for kind in range(len(KINDS))]
                texts = [pa.array([join(spans[i]) for spans in found], pa.string()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(k, 500), *counts, *texts], ["doc_id", *(f"n_{x}" for x in KINDS), "base", "spans"])

    return run


def personal_data(docs: DataFrame, weights: dict) -> DataFrame:
    """Personal data of every whole text of ``docs(doc_id, text)``; null counts as empty.

    Returns ``doc_id``, the number of pattern spans of each kind, a digest of
    them, and ``spans``: all spans as ``kind:start:end`` in code points.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    counts = ", ".join(f"n_{x} long" for x in KINDS)
    found = rows.mapInArrow(_spans(weights), f"doc_id {dict(rows.dtypes)['doc_id']}, {counts}, base string, spans string")
    return found.select("doc_id", *(f"n_{x}" for x in KINDS), F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
