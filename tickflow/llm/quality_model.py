"""Quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every term a fixed sparse random vector and describes a
word by the sum of its neighbours' vectors over a sample of texts.  A document is
the mean of its words' vectors.  Two dense layers turn that into a logit, and a
temperature fitted on rows kept apart makes the probabilities honest.

A word counts twice: as itself and as its shape (capitals, small letters, digits
and symbols, each run once), so noise is recognised in words never seen before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import tokens
from tickflow.llm.shared import fold

DIMENSIONS, SIGNS = 48, 6
HIDDEN = 32

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 48, 65, 97, 97
_REPEATED = np.uint64(1)


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and shapes of every text (two columns), and where each text begins."""
    found = tokens.words(column)
    classes = _CLASS[found.data]
    first_of_run = np.ones(len(classes), bool)
    first_of_run[1:] = classes[1:] != classes[:-1]
    first_of_run[found.starts] = True
    runs = np.concatenate(([0], np.cumsum(first_of_run)))
    codes = tokens.mix(classes[first_of_run].astype(np.uint64) + np.uint64(2))
    shapes = np.empty((0,), np.uint64)
    if len(found.starts):
        heads, tails = runs[found.starts], runs[found.ends]
        place = np.arange(len(codes)) - np.repeat(heads, np.diff(np.append(heads, len(codes)))) if heads[0] == 0 else None
        if place is None:  # white space stands before the first word
            codes = codes[heads[0] :]
            tails, heads = tails - heads[0], heads - heads[0]
            place = np.arange(len(codes)) - np.repeat(heads, np.diff(np.append(heads, len(codes))))
        inside = place < np.repeat(tails - heads, np.diff(np.append(heads, len(codes))))
        weighted = np.where(inside, codes * tokens.power_table(int(place.max()) + 1)[place], np.uint64(0))
        shapes = tokens.mix(np.add.reduceat(weighted, heads))
        again = np.zeros(len(shapes), bool)
        again[1:] = found.hashes[1:] == found.hashes[:-1]
        again[found.first[found.first < len(again)]] = False
        shapes[again] = _REPEATED
    return np.stack((found.hashes, shapes), axis=1), found.first


def _index_vectors(terms: np.ndarray) -> np.ndarray:
    """The sparse random vector of each term: a few entries of plus or minus one."""
    out = np.zeros((len(terms), DIMENSIONS), np.float32)
    for k in range(SIGNS):
        drawn = tokens.mix(terms + np.uint64(k + 1))
        np.add.at(out, (np.arange(len(terms)), (drawn >> np.uint64(8)) % np.uint64(DIMENSIONS)), 1.0 - 2.0 * (drawn & np.uint64(1)))
    return out


@dataclass
class QualityModel:
    """Word vectors, network weights and temperature."""

    terms: np.ndarray
    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def features(self, column: pa.Array) -> np.ndarray:
        """Mean vector of the words and of the shapes of each text; zeros for a text without words."""
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        each = [self._features(part.column("text")) for part in tokens.parts(batch, "text", 1 << 19)]
        return np.concatenate(each or [np.zeros((0, 2 * DIMENSIONS), np.float32)])

    def _features(self, column: pa.Array) -> np.ndarray:
        found, first = _terms(column)
        out = np.zeros((len(column), 2 * DIMENSIONS), np.float32)
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        for side in (0, 1) if len(full) else ():
            at = np.minimum(np.searchsorted(self.terms, found[:, side]), len(self.terms) - 1)
            at[self.terms[at] != found[:, side]] = len(self.terms)  # unknown terms have the zero vector
            total = np.add.reduceat(self.vectors[at], first[:-1][full], axis=0)
            out[full, side * DIMENSIONS : (side + 1) * DIMENSIONS] = total / sizes[full, None]
        return out

    def logits(self, features: np.ndarray) -> np.ndarray:
        centre, scale, w1, b1, w2, b2 = self.layers
        return np.tanh((features - centre) / scale @ w1 + b1) @ w2 + b2

    def scores(self, column: pa.Array) -> np.ndarray:
        return _sigmoid(self.logits(self.features(column)).astype(np.float64) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _word_vectors(column: pa.Array, window: int = 2, most_terms: int = 40_000) -> tuple[np.ndarray, np.ndarray]:
    """Context vectors of the most frequent terms of a sample, each of length one; the last row is zero."""
    found, first = _terms(column)
    distinct, inverse, counts = np.unique(found, return_inverse=True, return_counts=True)
    inverse = inverse.reshape(found.shape)
    index = _index_vectors(distinct)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    context = index.copy()
    for step in range(1, window + 1):
        near = np.flatnonzero(text[step:] == text[:-step])
        for some in np.array_split(near, len(near) // 100_000 + 1):
            for side in (0, 1):
                for a, b in ((some, some + step), (some + step, some)):
                    order = np.argsort(inverse[a, side], kind="stable")
                    owner = inverse[a, side][order]
                    heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))[: len(owner)]
                    context[owner[heads]] += np.add.reduceat(index[inverse[b, 1][order]], heads, axis=0) if len(heads) else 0
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    kept = np.sort(np.argsort(-counts, kind="stable")[:most_terms])
    return distinct[kept], np.vstack((context[kept], np.zeros((1, DIMENSIONS), np.float32)))


def train(column: pa.Array, labels: np.ndarray, steps: int = 600, seed: int = 11) -> QualityModel:
    """Fit the model on texts with 0/1 labels; a fifth of the rows sets the temperature."""
    if not len(labels) or len(set(labels.tolist())) < 2:
        # Without examples of both kinds every text gets the share of ones, or one half.
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        flat = (np.zeros(2 * DIMENSIONS), np.ones(2 * DIMENSIONS), np.zeros((2 * DIMENSIONS, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share)))
        return QualityModel(np.zeros(1, np.uint64), np.zeros((2, DIMENSIONS), np.float32), flat, 1.0)
    model = QualityModel(*_word_vectors(column), layers=(), temperature=1.0)
    x, y = model.features(column), labels.astype(np.float64)
    random = np.random.default_rng(seed)
    apart = random.random(len(y)) < 0.2
    centre, scale = x[~apart].mean(0), x[~apart].std(0) + 1e-3
    inputs, wanted = (x[~apart] - centre) / scale, y[~apart]
    weights = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        hidden = np.tanh(inputs @ weights[0] + weights[1])
        error = (_sigmoid(hidden @ weights[2] + weights[3]) - wanted) / len(wanted)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        slopes = [inputs.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum()]
        for i, slope in enumerate(slopes):  # Adam
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] = weights[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    model.layers = (centre, scale, *weights)
    if apart.any():
        logits = model.logits(x[apart])
        loss = lambda t: -np.mean(np.log(np.where(y[apart] > 0, _sigmoid(logits / t), 1 - _sigmoid(logits / t)) + 1e-12))
        model.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, rows: int = 3000) -> QualityModel:
    """Train on at most ``rows`` labelled documents, drawn by the hash of their ids.

    ``rows`` bounds what reaches the driver.  Labels that are null are ignored.
    """
    drawn = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(drawn), "id").select("id", "text", "label").toArrow().sort_by([("id", "ascending"), ("text", "ascending"), ("label", "ascending")])
    return train(sample.column("text").combine_chunks(), sample.column("label").to_numpy())


def with_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability that each text is of good quality.

    A null or empty text is scored like any other, from features that are all zero.
    An existing column named ``score_column`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(held.value.scores(texts), pa.float64())

    return docs.withColumn(score_column, score(F.col(text_column)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from two thirds of the labels; the others are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 3) != 1)
    scored = with_quality(docs, fit_quality(docs, labels, "doc_id", "text", "quality"))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
