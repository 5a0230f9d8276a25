"""Score text quality with supervised subword embeddings.

Every word, pair of neighbouring words and character n-gram of a text is
hashed to a bucket that has a learned vector. The average of a text's vectors
goes through a softmax layer. Vectors and layer are trained together by
stochastic gradient descent on labelled texts. Since the layer is linear, each
bucket's vector is folded into one number before scoring, which changes no score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.language import held_out
from silverline.llm.permutation import scramble
from silverline.llm.support import SPACE, durable
from silverline.sources.tables import read_table

GRAMS = (2, 3, 4)
BUCKETS = 1 << 16
BASE = 1_000_003


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64."""
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(count - 1, 0), base, np.uint64))), dtype=np.uint64)[:count]


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every feature, the text it belongs to); every text has the feature 0, and none that reaches into another.

    A text's features and their order are the same whatever texts stand beside it.
    """
    # each text stands between spaces of its own
    data = np.frombuffer(b"".join(b" " + t + b" " for t in texts), np.uint8)
    text_at = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    word = ~SPACE[data]
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    first, last = edges[::2], edges[1::2]
    value = data.astype(np.uint64) + np.uint64(1)
    found, owner = [np.zeros(len(texts), np.int64)], [np.arange(len(texts))]

    def add(hashed: np.ndarray, start: np.ndarray, end: np.ndarray, kind: int) -> None:
        whole = text_at[start] == text_at[end]
        found.append((scramble(hashed[whole] + np.uint64(kind << 56)) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1)
        owner.append(text_at[start[whole]])

    gram = value.copy()
    for n in range(1, max(GRAMS)):
        gram = gram[:-1] * np.uint64(BASE) + value[n:] if len(gram) > 1 else gram[:0]
        if n + 1 in GRAMS:
            add(gram, np.arange(len(gram)), np.arange(len(gram)) + n, n + 1)
    if len(first):
        # a word's hash is a polynomial over all its bytes: a difference of running sums, moved to the word's start
        sums = np.concatenate(([np.uint64(0)], np.cumsum(value * _powers(BASE, len(value)), dtype=np.uint64)))
        hashed = (sums[last] - sums[first]) * _powers(pow(BASE, -1, 1 << 64), len(value))[first]
        add(hashed, first, first, 1)
        # a pair is the difference of its words, so all repeated words share a feature
        add(hashed[1:] - hashed[:-1], first[:-1], first[1:], 0)
    return np.concatenate(found), np.concatenate(owner)


@dataclass
class QualityModel:
    """What each bucket adds to the average from which the score comes, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> np.ndarray:
        """The probability of label 1 for each text; NULL counts as empty."""
        out = np.zeros(len(texts))
        part, size, begun = [], 0, 0
        for i, text in enumerate([*texts, None]):
            if i == len(texts) or size > 200_000:  # memory follows this, not the batch
                if part:
                    buckets, owner = features(part)
                    total = np.bincount(owner, self.weights[buckets], minlength=len(part))
                    out[begun:i] = total / np.bincount(owner, minlength=len(part)) + self.bias
                part, size, begun = [], 0, i
            part.append(text.encode("utf-8", "replace") if isinstance(text, str) else b"")
            size += len(part[-1])
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


@dataclass
class Sample:
    """Labelled texts as the buckets of their features, one text after the other, with each bucket's share of its text."""

    buckets: np.ndarray
    shares: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray


def train(sample: Sample, width: int = 8, steps: int = 1000, rate: float = 20.0, batch: int = 32, seed: int = 1) -> QualityModel:
    """Fit vectors and softmax layer. Both labels weigh the same in total, whatever their numbers."""
    labels = sample.labels
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), 30.0 * (2 * float(labels.mean()) - 1) if len(labels) else 0.0)
    rng = np.random.default_rng(seed)
    vectors, layer, bias = rng.normal(0, 0.1, (width, BUCKETS)), rng.normal(0, 0.1, (width, 2)), np.zeros(2)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(-(-steps * batch // len(labels)))])
    starts = np.cumsum(sample.sizes) - sample.sizes
    for n, rows in enumerate(np.array_split(order[: steps * batch], steps)):
        step = rate * (1 - n / steps)
        own = np.concatenate([np.arange(starts[r], starts[r] + sample.sizes[r]) for r in rows])
        buckets, shares, begins = sample.buckets[own], sample.shares[own], np.cumsum(sample.sizes[rows]) - sample.sizes[rows]
        mean = np.stack([np.add.reduceat(v[buckets] * shares, begins) for v in vectors], axis=1)
        odds = mean @ layer + bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(rows)), labels[rows]] -= 1
        error *= weight[rows, None] / len(rows)
        back = error @ layer.T
        layer -= 0.02 * step * mean.T @ error
        bias -= 0.02 * step * error.sum(axis=0)
        for d in range(width):
            vectors[d] -= step * np.bincount(buckets, np.repeat(back[:, d], sample.sizes[rows]) * shares, minlength=BUCKETS)
    return QualityModel(vectors.T @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  documents: int = 2000) -> QualityModel:
    """A model from a bounded sample of the labelled rows: ``documents`` whole texts, half of each label if there are as many."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = durable(known.groupBy("id").agg(F.max("label").alias("label")))
    hashed = F.xxhash64("id")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(hashed, "id").limit(documents // 2)
        chosen = part if chosen is None else chosen.union(part)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, label, text in zip(batch["id"], batch["label"], batch["text"]):
                buckets, counts = np.unique(features([text.encode("utf-8", "replace") if isinstance(text, str) else b""])[0], return_counts=True)
                shares = (counts / counts.sum()).astype(np.float32)
                yield pd.DataFrame({"id": [i], "label": [label], "buckets": [buckets.astype(np.uint16).tobytes()], "shares": [shares.tobytes()]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # at most ``documents`` rows are broadcast
    rows = texts.join(F.broadcast(chosen), "id").mapInPandas(counted, "id long, label int, buckets binary, shares binary").collect()
    rows.sort(key=lambda r: (r.id, r.buckets, r.shares))
    return train(Sample(
        np.frombuffer(b"".join(r.buckets for r in rows), np.uint16).astype(np.int32), np.frombuffer(b"".join(r.shares for r in rows), np.float32),
        np.array([len(r.buckets) // 2 for r in rows], np.int64), np.array([r.label for r in rows], np.int64),
    ))


def quality_column(spark: SparkSession, model: QualityModel) -> Callable:
    """A column function: text to the probability of label 1."""
    shared = spark.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = QualityModel(**shared.value)
        for texts in batches:
            yield pd.Series(known.score(texts))

    return scored


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 5, fold: int = 0, threshold: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, held_out, score and predicted (1 from ``threshold``).

    Labels of ``fold`` teach nothing. Scores come from whole texts alone.
    Without labels every score is 0.5. Other columns are ignored.
    """
    model = learn_quality(docs, labels.where(~held_out(id_col, folds, fold)), id_col, text_col)
    scored = docs.select(F.col(id_col), held_out(id_col, folds, fold).alias("held_out"), quality_column(docs.sparkSession, model)(text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
