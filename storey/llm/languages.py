"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its byte n-grams, hashed to a fixed
number of buckets.  Embeddings and softmax are trained together by stochastic
gradient descent in numpy on a bounded sample of labelled rows.  Temperature
and rejection limit are set on a part of the sample that training never sees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storey.llm.shingles import LOWER
from storey.llm.tables import drop_rows, packed, slices

BUCKETS, DIMENSIONS = 1 << 15, 16
#: Labelled rows per language that a model is fitted on.
SAMPLE = 1000
UNKNOWN = "und"

_BYTE = np.arange(256)
_LETTER = ((_BYTE >= ord("a")) & (_BYTE <= ord("z"))) | (_BYTE >= 0x80)
#: Lower case; everything but letters reads as a blank.
_FOLD = np.where(_LETTER[LOWER], LOWER, 0x20).astype(np.uint32)


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the two- and three-byte grams around each letter, and each text's offsets into them."""
    folded = np.concatenate([_FOLD[data], [0x20, 0x20]]).astype(np.uint32)
    at = np.flatnonzero(folded[:-2] != 0x20)
    before = folded[np.maximum(at - 1, 0)]
    before[np.isin(at, offsets)] = 0x20
    after = folded[at + 1]
    after[np.isin(at + 1, offsets)] = 0x20
    two = folded[at] * np.uint32(0x9E3779B1) + after * np.uint32(0x85EBCA77)
    three = two + before * np.uint32(0xC2B2AE3D) + np.uint32(1)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    grams = np.empty(2 * len(at), np.int64)
    for k, h in enumerate((two, three)):
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        grams[k::2] = h >> shift
    return grams, 2 * np.searchsorted(at, offsets)


@dataclass
class LanguageModel:
    """Class scores of each bucket; a text's scores are the mean over its buckets."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float  # calibrated scores below it are rejected

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        z = (means + self.bias) / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = packed(batch.column("text"))
        for k in range(batch.num_rows):
            grams, _ = subwords(data[offsets[k] : offsets[k + 1]], np.array([0, offsets[k + 1] - offsets[k]]))
            ids, counts = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(k, 1) for c in ("doc_id", "lang")), pa.array([ids.tolist()], pa.list_(pa.int32())), pa.array([counts.tolist()], pa.list_(pa.int32()))], ["doc_id", "lang", "ids", "counts"])


def train(labelled: DataFrame, *, sample: int = SAMPLE, epochs: int = 8, seed: int = 7) -> LanguageModel:
    """Fits a model on about ``sample`` rows per language of ``labelled(doc_id, text, lang)``.

    Rows are picked by a hash of their id.  Whole texts are turned into bucket
    counts on the executors, so the driver holds a bounded table.
    """
    usable = labelled.where("lang is not null and text is not null and doc_id is not null")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 0.0)
    shares = F.create_map(*(F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, sample / n))))
    picked = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    rows = picked.select("doc_id", "text", "lang").mapInArrow(_histograms, "doc_id long, lang string, ids array<int>, counts array<int>").collect()
    rows = [r for r in sorted(rows, key=lambda r: (r.doc_id, r.lang)) if r.ids]
    languages = sorted(counts)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    target = np.array([languages.index(r.lang) for r in rows], int)

    def dense(picks, thin):
        """Mean bucket weights; half of the rows thinned to a few grams when training, so that short texts are learnt too."""
        x = np.zeros((len(picks), BUCKETS), np.float32)
        for k, i in enumerate(picks):
            n = np.array(rows[i].counts, float)
            if thin and k % 2:
                n = rng.multinomial(rng.integers(6, 120), n / n.sum())
            x[k, rows[i].ids] = n / n.sum()
        return x

    grams = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    steps = max(1, epochs * -(-len(used) // 32))
    for step in range(steps):
        rate = 1 - step / steps
        picks = rng.choice(used, min(32, len(used)), replace=False) if len(used) else []
        if not len(picks):
            break
        x = dense(picks, True)
        mean = x @ grams
        z = mean @ weights + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(picks)), target[picks]] -= 1
        touched = np.flatnonzero(x.any(axis=0))
        back = p @ weights.T
        weights -= rate * 0.5 * mean.T @ p / len(picks)
        bias -= rate * 0.05 * p.mean(axis=0)
        grams[touched] -= rate * 60 * x[:, touched].T @ back / len(picks)

    model = LanguageModel(languages, grams @ weights, bias, 1.0, 0.0)
    check = held if len(held) else used
    means = np.concatenate([dense(check[k : k + 64], False) @ model.scores for k in range(0, len(check), 64)]) if len(check) else np.zeros((0, len(languages)))
    if len(means):
        truth = target[check]

        def loss(t):
            model.temperature = t
            return -np.log(model.probabilities(means)[np.arange(len(truth)), truth] + 1e-9).mean()

        model.temperature = min(np.geomspace(0.25, 8, 21), key=loss)
        p = model.probabilities(means)
        right = p.max(axis=1)[p.argmax(axis=1) == truth]
        # rejects next to none of the texts it gets right, and what is close to a guess
        model.least = float(min(np.quantile(right, 0.001), 0.5)) if len(right) else 0.0
    return model


def _predict(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            data, offsets = packed(batch.column("text"))
            for a, b in slices(offsets, 500_000):
                grams, at = subwords(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                sizes, means = np.diff(at), np.zeros((b - a, len(model.languages)))
                filled = np.flatnonzero(sizes)
                if len(filled):
                    for k in range(len(model.languages)):
                        means[filled, k] = np.add.reduceat(model.scores[:, k][grams], at[filled], dtype=np.float64) / sizes[filled]
                p = model.probabilities(means)
                names = pa.array(model.languages).take(pa.array(p.argmax(axis=1)))
                yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns), names, pa.array(p.max(axis=1))], [*batch.schema.names, "found", "score"])

    return run


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text of ``docs(doc_id, text)``: ``doc_id, lang_pred, score, accepted``.

    Null texts and texts without a letter get ``und`` with score 0 and are
    rejected, as is what scores below the model's limit.
    """
    text = F.col("text").cast("string")
    rows = docs.select("doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    found = rows.mapInArrow(_predict(model), f"doc_id {dict(rows.dtypes)['doc_id']}, text string, letters boolean, found string, score double")
    score = F.when(F.col("letters"), F.col("score")).otherwise(F.lit(0.0))
    return found.select(
        "doc_id", F.when(F.col("letters"), F.col("found")).otherwise(F.lit(UNKNOWN)).alias("lang_pred"), score.alias("score"),
        (F.col("letters") & (score >= model.least)).alias("accepted"),
    )


def fold(doc_id: Column) -> Column:
    """Quarter of the corpus that a document belongs to, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the documents whose language the model can't tell; null and repeated ids as in :func:`drop_rows`."""
    return drop_rows(docs, lambda rows: predict(rows, model).where("not accepted"))
