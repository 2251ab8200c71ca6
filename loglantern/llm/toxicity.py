"""A sparse toxicity classifier: logistic regression by FTRL-Proximal (McMahan et al., 2013)."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    pandas_udf,
    pmod,
    struct,
    xxhash64,
)

from loglantern.llm.tasks import Rows, map_groups, save, to_utf8_bytes
from loglantern.llm.words import (
    combine_hashes,
    distinct,
    tokenize_normalized,
    hash_words,
)

# Unigrams and bigrams use separate hash ranges, so the more numerous bigrams cannot swamp the
# unigrams through collisions.
_HASH_BITS = 22
_BIGRAM_OFFSETS = (1, 2)
_BIAS_INDEX = 0
_N_FEATURES = 1 + 2 * 2**_HASH_BITS


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    `max_examples` caps the number of labelled examples. They are hash-partitioned into shards of
    about `shard_bytes` of text, each shard runs FTRL for `epochs`, and the weights are averaged.
    `alpha` and `beta` set the per-coordinate learning rates, and `l1` and `l2` the regularisation.
    `pair_value` is the feature value of a bigram or skip-gram; a unigram has value 1.
    """

    max_examples: int = 60_000
    shard_bytes: int = 2**25
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1
    pair_value: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Feature indices and weights retained after L1 regularisation, bounded by the hash space."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return the probability that the text is toxic. Null and empty texts use only the bias."""
        features, weights = self.features, self.weights

        @pandas_udf("double")
        def predict_probability(texts: pd.Series) -> pd.Series:
            dense_weights = np.zeros(_N_FEATURES, np.float32)
            dense_weights[features] = weights
            margins = [
                dense_weights[_extract_features(text)].sum(dtype=np.float64)
                for text in texts
            ]
            return pd.Series([_sigmoid(margin) for margin in margins], dtype="float64")

        # Prevent pushdown of filters on the score, which would evaluate the UDF twice per row.
        return predict_probability.asNondeterministic()(to_utf8_bytes(column))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` (0 or 1) from `docs.text`, joined on `doc_id`.

    Features are hashed unigrams, bigrams and one-skip bigrams. Null ids and labels are ignored, an
    id with conflicting labels counts as toxic, duplicate rows count once and null text is treated
    as empty. No other column is read. With no training examples, every score is 0.5. The result
    does not depend on how the inputs are partitioned.
    """
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("int")
    ).dropna()
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sample = valid_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(training.max_examples)
    examples = docs.select("doc_id", to_utf8_bytes().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = save(examples.distinct(), "examples")

    total_bytes = examples.agg(F.sum(length("text"))).first()[0] or 0
    num_shards = max(1, math.ceil(total_bytes / training.shard_bytes))
    sharded = examples.select(
        pmod(xxhash64("doc_id", "text"), lit(num_shards)).alias("shard"),
        "toxic",
        "text",
    )
    fit = partial(_fit_shard, training=training)
    weights = map_groups(
        sharded, ["shard"], ["text", "toxic"], fit, "feature int, weight double"
    )
    mean_weights = (
        weights.groupBy("feature")
        .agg((F.sum("weight") / num_shards).cast("float"))
        .toArrow()
    )
    return ToxicityModel(mean_weights[0].to_numpy(), mean_weights[1].to_numpy())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score` >= `threshold`) for each row.

    Null text is scored as empty, duplicates are preserved, and empty input yields empty output.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving all columns.

    Null text is scored as empty, duplicates are kept or dropped together, and empty input yields
    empty output.
    """
    scored = docs.select(struct("*").alias("row"), model.score().alias("score"))
    return scored.where(col("score") < threshold).select("row.*")


def _extract_features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct feature indices of a text: bias, unigrams, then bigrams."""
    unigrams = hash_words(tokenize_normalized(text))
    bigrams = [
        combine_hashes(unigrams[:-gap] + np.uint64(gap), unigrams[gap:])
        for gap in _BIGRAM_OFFSETS
    ]
    indices = (
        np.concatenate([unigrams, *bigrams]) >> np.uint64(64 - _HASH_BITS)
    ).astype(np.int32) + 1
    indices[len(unigrams) :] += 2**_HASH_BITS
    return distinct(np.append(indices, np.int32(_BIAS_INDEX)))


def _fit_shard(_: tuple, rows: Rows, training: TrainingConfig) -> Rows:
    examples = [(toxic, _extract_features(text)) for toxic, text in rows]
    z_acc, n_acc = np.zeros((2, _N_FEATURES), np.float32)

    def get_feature_values(features: np.ndarray) -> np.ndarray:
        return np.where(
            features > 2**_HASH_BITS, np.float32(training.pair_value), np.float32(1)
        )

    def compute_weights(
        features: np.ndarray, z: np.ndarray, sqrt_n: np.ndarray
    ) -> np.ndarray:
        shrunk_z = np.maximum(
            np.abs(z) - np.float32(training.l1) * (features != _BIAS_INDEX), 0
        )
        return (
            -np.sign(z)
            * shrunk_z
            / ((training.beta + sqrt_n) / training.alpha + training.l2)
        )

    rng = np.random.default_rng(0)
    for _ in range(training.epochs):
        for index in rng.permutation(len(examples)):
            toxic, features = examples[index]
            values, z, n = (
                get_feature_values(features),
                z_acc[features],
                n_acc[features],
            )
            sqrt_n = np.sqrt(n)
            weights = compute_weights(features, z, sqrt_n)
            gradient = (_sigmoid(float(weights @ values)) - toxic) * values
            n += gradient * gradient
            z_acc[features] = (
                z + gradient - (np.sqrt(n) - sqrt_n) / training.alpha * weights
            )
            n_acc[features] = n
    features = np.union1d(
        np.flatnonzero((z_acc > training.l1) | (z_acc < -training.l1)), [_BIAS_INDEX]
    )
    weights = compute_weights(features, z_acc[features], np.sqrt(n_acc[features]))
    yield from zip(features.tolist(), (weights * get_feature_values(features)).tolist())


def _sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-max(margin, -700)))
