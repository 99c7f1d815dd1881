"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed single words, word pairs and pairs that skip one word. The
learner gives every weight its own learning rate and sets weights without
enough evidence to exactly zero (L1), so the model that goes to the executors
is a few thousand numbers, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from playerlens.llm.words import mix, slices, words

FEATURE_BITS = 20
TRAINING_ROWS = 8000
EPOCHS = 4


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text and the place of the text of each."""
    w = words(texts, fold_case=True, plain=True)
    text = np.repeat(np.arange(len(texts)), np.diff(w.first))
    hashes, of = [mix(w.hashes)], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        pair = w.hashes[:-gap] * np.uint64(2 * gap + 1) + (w.hashes[gap:] ^ np.uint64(gap))
        hashes.append(mix(pair)[same])
        of.append(text[gap:][same])
    return (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), np.concatenate(of)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights that aren't zero, by feature, and the bias."""

    feature: np.ndarray
    weight: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        dense = np.zeros(1 << FEATURE_BITS, np.float32)
        dense[self.feature] = self.weight
        total = np.full(len(texts), self.bias)
        for at in range(0, len(texts), 1000):
            found, of = features(texts[at : at + 1000])
            known = dense[found] != 0
            # A feature counts once in a text, however often it occurs.
            pairs = np.unique(of[known].astype(np.int64) << FEATURE_BITS | found[known])
            np.add.at(total, at + (pairs >> FEATURE_BITS), dense[pairs & ((1 << FEATURE_BITS) - 1)])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def ftrl(
    rows: list[np.ndarray], labels: np.ndarray, alpha: float = 3.0, beta: float = 1.0, l1: float = 3.0, l2: float = 0.0
) -> ToxicityModel:
    """Fit on rows of distinct features. ``alpha`` and ``beta`` set the rates of
    the weights, ``l1`` how much evidence a weight needs, ``l2`` shrinks it."""
    bias = 1 << FEATURE_BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and values of the weights that aren't zero; the bias comes last."""
        enough = np.abs(z) > l1
        enough[-1] = z[-1] != 0
        at = np.flatnonzero(enough)
        least = np.where(at == len(z) - 1, 0, l1)
        return at, (np.sign(z[at]) * least - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(5)
    rows = [np.append(r, bias) for r in rows]
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            # Few weights of a row aren't zero: only these need roots and quotients.
            row = rows[i]
            z_row, n_row = z[row], n[row]
            at, some = weights(z_row, n_row)
            w = np.zeros(len(row))
            w[at] = some
            g = 1 / (1 + np.exp(-min(max(w.sum(), -30), 30))) - labels[i]
            z_new = z_row + g
            z_new[at] = z_row[at] + (g - (np.sqrt(n_row[at] + g * g) - np.sqrt(n_row[at])) / alpha * some)
            z[row], n[row] = z_new, n_row + g * g
    at, some = weights(z, n)
    w = np.zeros(bias + 1)
    w[at] = some
    used = np.flatnonzero(w[:bias])
    return ToxicityModel(used, w[used].astype(np.float32), float(w[bias]))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, a fixed pseudo-random sample.

    ``labels`` has doc_id and toxic (0 or 1); rows where either is null aren't
    used. Without any labelled document every text scores one half."""
    sample = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, of = features(part["text"])
                cuts = np.searchsorted(np.sort(of), np.arange(part.num_rows + 1))
                found = found[np.argsort(of, kind="stable")]
                sets = [np.unique(found[a:b]).astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.record_batch([part["doc_id"], pa.array(sets, pa.binary()), part["toxic"]], names=["doc_id", "features", "toxic"])

    # The sample has at most ``rows`` rows of two numbers.
    joined = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    got = joined.mapInArrow(run, "doc_id long, features binary, toxic int").collect()
    got.sort(key=lambda r: (r["doc_id"], r["toxic"], r["features"]))
    return ftrl([np.frombuffer(r["features"], "<i4") for r in got], np.array([r["toxic"] for r in got], float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) for every whole text.

    Null and empty texts get the score of the bias alone. All columns and
    rows are kept; a column named ``score`` is replaced."""
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([*part.columns, pa.array(model.scores(part["text"]))], names=[*part.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
