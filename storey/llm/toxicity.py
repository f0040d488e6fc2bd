"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models tell how likely each letter is after the ones before it.  Strings
of four and three letters are counted per class.  Both classes share the
counts of shorter strings, so an expression that is rare in one of them speaks
for neither.  The difference of a text's two log-likelihoods, divided by its
length, is turned into a probability on labelled rows that were not counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storey.llm.tables import materialize, packed, slices

#: What is taken off every count and given to strings not seen.
DISCOUNT = 0.75
#: Strings that make up less than this share of both classes are left to shorter ones; so a model has at most 2**21.
LEAST_SHARE = 2.0**-20
#: One in so many labelled rows sets the probabilities and is not counted.
CHECKED = 8
_MASKS = {k: np.uint64(2 ** (16 * k) - 1) for k in (1, 2, 3)}


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each character as it is read: letters as the low 16 bits of their code, all others as a blank."""
    return np.array([code & 0xFFFF if chr(code).isalpha() else 0x20 for code in range(0x110000)], np.uint64)


def letter_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every four letters in a row, packed into a number, and the text each belongs to.

    Letters are in lower case, anything between them reads as one blank, and a
    blank stands before and after each text.
    """
    lowered = pc.utf8_lower(texts.fill_null(""))
    sizes = np.append(1, pc.utf8_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    joined = " " + "".join(t + " " for t in lowered.to_pylist())
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    text = np.repeat(np.arange(-1, len(texts)), sizes)
    kept = np.append(True, (codes[1:] != 0x20) | (codes[:-1] != 0x20))
    codes, text = codes[kept], text[kept]
    if len(codes) < 4:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    strings = codes[:-3] << np.uint64(48) | codes[1:-2] << np.uint64(32) | codes[2:-1] << np.uint64(16) | codes[3:]
    own = (text[1:-2] == text[3:]) & ((text[:-3] == text[3:]) | (codes[:-3] == 0x20))
    return strings[own], text[3:][own]


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    _, offsets = packed(batch.column("text"))
    for a, b in slices(offsets, 2_000_000):
        part = batch.slice(a, b - a)
        yield part, *letter_strings(part.column("text"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, strings, text in _parts(batch):
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)[text]
            found, at = np.unique(strings, return_inverse=True)
            counts = [pa.array(np.bincount(at, weights=w, minlength=len(found)).astype(np.int64)) for w in (~toxic, toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *counts], ["string", "ordinary", "toxic"])


def _smoothed(strings: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of each string's last letter after the others, given that without the first of them."""
    before, at = np.unique(strings >> np.uint64(16), return_inverse=True)
    total = np.bincount(at, weights=counts, minlength=len(before))[at]
    kinds = np.bincount(at, weights=counts > 0, minlength=len(before))[at]
    return np.where(total > 0, (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds * shorter) / np.maximum(total, 1), shorter)


@dataclass
class ToxicityModel:
    """Log-likelihood ratio of the last letter of strings of four and of three letters, and how to read their mean."""

    four: np.ndarray
    four_ratio: np.ndarray
    three: np.ndarray
    three_ratio: np.ndarray

    @classmethod
    def fit(cls, strings: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> "ToxicityModel":
        """Model from the sorted ``strings`` of four letters and how often each class has them."""
        three, at3 = np.unique(strings & _MASKS[3], return_inverse=True)
        two, at2, before2 = np.unique(three & _MASKS[2], return_inverse=True, return_counts=True)
        one, at1, before1 = np.unique(two & _MASKS[1], return_inverse=True, return_counts=True)
        shared = _smoothed(two, before2, (before1 / max(before1.sum(), 1))[at1])[at2]
        ratios = []
        for counts in (ordinary, toxic):
            shorter = _smoothed(three, np.bincount(at3, weights=counts > 0, minlength=len(three)), shared)
            ratios.append((np.log(_smoothed(strings, counts, shorter[at3])), np.log(shorter)))
        return cls(strings, ratios[1][0] - ratios[0][0], three, ratios[1][1] - ratios[0][1])

    def ratios(self, strings: np.ndarray) -> np.ndarray:
        """Ratio of each string, or of its last three letters where the whole is unknown; 0 where these are too."""
        out = np.zeros(len(strings))
        if len(self.four):
            at = np.minimum(np.searchsorted(self.four, strings), len(self.four) - 1)
            known = self.four[at] == strings
            out[known] = self.four_ratio[at[known]]
            rest = np.flatnonzero(~known)
            ends = strings[rest] & _MASKS[3]
            at = np.minimum(np.searchsorted(self.three, ends), len(self.three) - 1)
            known = self.three[at] == ends
            out[rest[known]] = self.three_ratio[at[known]]
        return out


def train(labelled: DataFrame) -> ToxicityModel:
    """Counts the letters of all rows of ``labelled(text, toxic)`` and fits both models."""
    counts = labelled.mapInArrow(_count, "string long, ordinary long, toxic long").groupBy("string").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    counts = materialize(counts, "letters")
    total = counts.agg(F.coalesce(F.sum("ordinary"), F.lit(0)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    frequent = (F.col("ordinary") >= max(total[0] * LEAST_SHARE, 1)) | (F.col("toxic") >= max(total[1] * LEAST_SHARE, 1))
    table = counts.where(frequent).toArrow()
    strings, ordinary, toxic = (table.column(k).to_numpy() for k in ("string", "ordinary", "toxic"))
    order = np.argsort(strings.view(np.uint64))
    return ToxicityModel.fit(strings.view(np.uint64)[order], ordinary[order], toxic[order])


def _ratio(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            for part, strings, text in _parts(batch):
                n = np.bincount(text, minlength=part.num_rows)
                mean = np.bincount(text, weights=model.value.ratios(strings), minlength=part.num_rows) / np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(mean)], ["doc_id", "ratio"])

    return run


def calibrate(ratio: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float, float]:
    """``(slope, shift, low, high)`` of the probability ``low + (high - low) / (1 + exp(-slope * ratio - shift))`` of a toxic label.

    ``low`` and ``high`` allow for wrong labels on either side.  Fitted in turns to ``ordinary`` and
    ``toxic`` rows per ``ratio``: how likely each row is truly toxic, then the curve.
    """
    share = (toxic.sum() + 0.5) / (toxic.sum() + ordinary.sum() + 1)
    if not toxic.sum() or not ordinary.sum():
        return 0.0, float(np.log(share / (1 - share))), 0.0, 1.0
    n = ordinary + toxic
    middle = (ratio * n).sum() / n.sum()
    scale = max(float(np.sqrt((n * (ratio - middle) ** 2).sum() / n.sum())), 1e-9)
    x = np.stack([(ratio - middle) / scale, np.ones(len(ratio))])
    curve, low, high = np.array([1.0, np.log(share / (1 - share))]), share / 2, 0.9
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(curve @ x, -30, 30)))
        if_toxic, if_ordinary = p * high / (p * high + (1 - p) * low), p * (1 - high) / (p * (1 - high) + (1 - p) * (1 - low))
        truly = toxic * if_toxic + ordinary * if_ordinary
        high = ((toxic * if_toxic).sum() + 9) / (truly.sum() + 10)
        low = ((toxic * (1 - if_toxic)).sum() + 0.1) / ((n - truly).sum() + 10)
        slope = x @ (truly - n * p) - [0.1 * curve[0], 0]
        bend = (x * (n * p * (1 - p))) @ x.T + np.diag([0.1, 1e-6])
        curve = curve + np.clip(np.linalg.solve(bend, slope), -1, 1)
        curve[0] = max(curve[0], 0)
    return float(curve[0] / scale), float(curve[1] - curve[0] * middle / scale), float(low), float(max(high, low))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each row of ``docs(doc_id, text)`` is toxic, learnt from the rows that ``labels(doc_id, toxic)`` names.

    All labelled rows count, but for one in ``CHECKED`` (by a hash of the id),
    which set the probabilities.  Labels are never inputs of a score.

    Returns ``doc_id, score``, one row per input row.  Null texts and texts
    without letters get what is likely for a text that speaks for neither
    side.  Rows without an id are scored, not learnt from; of several labels
    of an id, toxic counts, and they hold for all rows with that id.  With no
    labels of one kind, all scores are equal.  Other columns are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.where("toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    checked = F.pmod(F.xxhash64("doc_id"), F.lit(CHECKED)) == 0
    # dealt by id whatever the number of labels, so that a run on a small table foretells a large one
    model = train(rows.join(known.where(~checked).hint("merge"), "doc_id").select("text", "toxic"))
    found = materialize(rows.mapInArrow(_ratio(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, ratio double"), "toxicity")
    steps = F.round(F.greatest(F.lit(-2.0), F.least(F.lit(2.0), "ratio")), 3)  # at most 4,001 values
    seen = found.where(checked).join(known, "doc_id").groupBy(steps.alias("ratio")).agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic")).orderBy("ratio").toPandas()
    slope, shift, low, high = calibrate(*(seen[k].to_numpy(float) for k in ("ratio", "ordinary", "toxic")))
    return found.select("doc_id", (low + (high - low) / (1 + F.exp(-slope * F.col("ratio") - shift))).alias("score"))
