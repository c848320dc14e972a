"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

The score of a text with features x is

    sigmoid(b + sum_i w_i x_i + 1/2 sum_f [(sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2])

so all pairs of features interact, at a cost linear in their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import hashed_share, held_out
from blotter.llm.dart_minhash import scramble

WORD_BUCKETS = 1 << 14
FACTORS = 4
#: Labelled documents that the model is fitted on, about; more labels add nothing measurable.
SAMPLE_DOCS = 4_000
#: Least number of training steps, each on about ``BATCH_DOCS`` documents.
STEPS = 200
BATCH_DOCS = 128
LEARNING_RATE = 0.05
DECAY = 1e-4
#: Texts scoring at least this are predicted good.
THRESHOLD = 0.3

STRUCTURE = ("one", "log_words", "log_lines", "word_length", "capitals", "digits", "symbols", "stops", "bars",
             "distinct_words", "echoed_words", "repeated_lines", "log_declared_chars", "no_declared_chars")
FEATURES = len(STRUCTURE) + WORD_BUCKETS


#: Kinds of bytes whose shares in a text are features, with their scales.
BYTE_KINDS = ((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 5), (b"0123456789", 5), (b"#*$%&<>!", 10), (b".,;:?", 10), (b"|", 10))
BYTE_SCALES = np.stack([np.isin(np.arange(256), list(chars)) * float(scale) for chars, scale in BYTE_KINDS], axis=1)


IS_GAP = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BASE = 0x9E3779B1
INVERSE_BASE = pow(BASE, -1, 1 << 32)


def word_hashes(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a text given as bytes, for all words at once.

    A word's hash is a polynomial of its bytes: the difference of two running sums over
    the whole text, moved to the word's own start. This takes no lookup for each word.
    """
    edges = np.flatnonzero(np.diff(IS_GAP[chars], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(chars) + 1, np.uint32)
    np.cumsum((chars + np.uint32(1)) * np.cumprod(np.full(len(chars), BASE, np.uint32), dtype=np.uint32),
              dtype=np.uint32, out=sums[1:])
    back = np.cumprod(np.full(len(chars), INVERSE_BASE, np.uint32), dtype=np.uint32)
    return scramble(((sums[ends] - sums[starts]) * back[starts]).astype(np.uint64))


def features(text: str | None, declared_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a whole text (null: empty) and its declared length (may be missing)."""
    text = text or ""
    chars = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    lines = text.split("\n")
    hashed = word_hashes(chars)
    n = max(1, len(hashed))
    distinct = len(np.unique(hashed))
    # Words that share a bucket are one feature, so a text never has more features than there are buckets.
    words = np.bincount((hashed % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)
    buckets = np.flatnonzero(words)
    histogram = np.bincount(chars, minlength=256)
    missing = declared_chars is None or not np.isfinite(declared_chars)
    structure = (
        1.0, np.log1p(len(hashed)) / 10, np.log1p(len(lines)) / 10, min(len(text) / n, 40) / 10,
        *(histogram @ BYTE_SCALES / max(1, histogram.sum())),
        distinct / n, np.count_nonzero(hashed[1:] == hashed[:-1]) / n, 1 - len(set(lines)) / len(lines),
        0.0 if missing else np.log1p(max(0.0, declared_chars)) / 10, float(missing),
    )
    return (np.concatenate([np.arange(len(STRUCTURE)), len(STRUCTURE) + buckets]),
            np.concatenate([np.asarray(structure, np.float64), np.sqrt(words[buckets] / n)]))


@dataclass
class FactorisationMachine:
    """Weights of single features (``linear``) and the factors of their pairs (``pairs``)."""

    linear: np.ndarray
    pairs: np.ndarray

    @staticmethod
    def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
        """Adam on the logistic loss, in small batches; the same rows always give the same model."""
        rng = np.random.default_rng(7)
        model = FactorisationMachine(np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, FACTORS)))
        if not rows or labels.min() == labels.max():  # nothing to tell apart
            model.pairs[:] = 0
            model.linear[0] = 0.0 if not rows else 4.0 * (2 * labels[0] - 1)
            return model
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.linear, model.pairs)]
        step = 0
        while step < STEPS:
            for batch in np.array_split(rng.permutation(len(rows)), -(-len(rows) // BATCH_DOCS)):
                step += 1
                gradients = model._gradients([rows[i] for i in batch], labels[batch])
                for p, g, (m, v) in zip((model.linear, model.pairs), gradients, moments):
                    g += DECAY * p
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return model

    def _gradients(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the mean loss over ``rows`` by ``linear`` and by ``pairs``."""
        index, value = (np.concatenate([r[k] for r in rows]) for k in (0, 1))
        row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
        slope = (np.array([self.score(r) for r in rows]) - labels) / len(rows)
        sums = np.stack([v @ self.pairs[i] for i, v in rows])
        pull = slope[row] * value
        squares = np.bincount(index, pull * value, FEATURES)
        pairs = np.stack([np.bincount(index, pull * sums[row, f], FEATURES) for f in range(FACTORS)], axis=1)
        return np.bincount(index, pull, FEATURES), pairs - squares[:, None] * self.pairs

    def score(self, row: tuple[np.ndarray, np.ndarray]) -> float:
        """Between 0 and 1; higher for texts more like the good ones."""
        index, value = row
        factors = self.pairs[index]
        squares = (value * value) @ (factors * factors)
        return float(_sigmoid(self.linear[index] @ value + 0.5 * ((value @ factors) ** 2 - squares).sum()))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit on a bounded random sample of labelled documents outside the held-out fifth.

    ``labels`` has doc_id and quality (0 or 1; null rows are left out). Only the
    features of about ``SAMPLE_DOCS`` documents reach the driver.
    """
    usable = labels.filter(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality")
    n = usable.count()
    # About SAMPLE_DOCS rows of two numbers at any size, so sending them to every task is safe.
    sample = F.broadcast(usable.filter(hashed_share("doc_id", seed=2) * n < SAMPLE_DOCS).dropDuplicates(["doc_id"]))
    texts = docs.select("doc_id", "text", F.col("n_chars").cast("double").alias("n_chars")).join(sample, "doc_id")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [features(t, c) for t, c in zip(b["text"], b["n_chars"])]
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"],
                                "index": [i.astype(np.int32) for i, _ in found],
                                "value": [v.astype(np.float32) for _, v in found]})

    rows = texts.mapInPandas(extract, "doc_id long, quality int, index array<int>, value array<float>").toArrow().to_pandas()
    rows = rows.sort_values("doc_id")
    pairs = [(np.asarray(i, np.int64), np.asarray(v, np.float64)) for i, v in zip(rows["index"], rows["value"])]
    return FactorisationMachine.fit(pairs, rows["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted.

    An empty or null text has a score too; repeated rows have the same score each.
    """
    model = fit_quality_model(docs, labels)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lengths in batches:
            yield pd.Series([model.score(features(t, c)) for t, c in zip(texts, lengths)], dtype="float64")

    scored = docs.select("doc_id", score("text", F.col("n_chars").cast("double")).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
