"""An additive model of categorical effects, fitted with aggregations and applied with joins.

Effects are fitted sequentially, from coarse keys to fine ones, each on the residuals of the
previous levels. A group's effect is shrunk towards zero by a pseudo-count of requests with the
expected outcome, so rare or unseen values fall back to their coarser groups.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from loglantern.operators.scaling import join_lookup
from loglantern.session import materialize

# Round coefficients so that they do not depend on floating-point summation order.
_DECIMALS = 6
_PROBABILITY_EPSILON = 1e-6


@dataclass(frozen=True)
class LinkFunction:
    """A link function and its inverse, mapping between the expected outcome and the linear score."""

    to_score: Callable[[Column], Column]
    to_mean: Callable[[Column], Column]


def _clip_probability(probability: Column) -> Column:
    lower_clipped = greatest(probability, lit(_PROBABILITY_EPSILON))
    return least(lower_clipped, lit(1 - _PROBABILITY_EPSILON))


def _log_odds(probability: Column) -> Column:
    probability = _clip_probability(probability)
    return log(probability / (1 - probability))


IDENTITY = LinkFunction(lambda mean: mean, lambda score: score)
LOGIT = LinkFunction(_log_odds, lambda score: _clip_probability(1 / (1 + exp(-score))))


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model: an intercept and one lookup table of key columns and `effect` per level."""

    link: LinkFunction
    intercept: float
    effects: tuple[DataFrame, ...] = ()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an `expected` column with the predicted outcome for each row."""
        df = df.withColumn("score", lit(self.intercept))
        for effect_table in self.effects:
            df = join_lookup(
                df, effect_table, effect_table.drop("effect").columns, "left"
            )
            score = col("score") + coalesce("effect", lit(0.0))
            df = df.withColumn("score", score).drop("effect")
        return df.withColumn("expected", self.link.to_mean(col("score"))).drop("score")


def fit_effects(
    df: DataFrame,
    outcome: Column,
    levels: Sequence[Sequence[str]],
    link: LinkFunction,
    prior_requests: float,
    min_requests: int = 3,
) -> EffectsModel:
    """Fit one effect table per level of key columns.

    The input is scanned once and pre-aggregated by feature combination. Groups with fewer than
    `min_requests` requests get no effect of their own.
    """
    features = list(dict.fromkeys(key for level in levels for key in level))
    aggs = [count("*").alias("requests"), F.sum(outcome).alias("outcome")]
    feature_totals = materialize(df.groupBy(*features).agg(*aggs), "cells")
    request_count = F.sum("requests")
    outcome_sum = F.sum("outcome")
    intercept = F.round(link.to_score(outcome_sum / request_count), _DECIMALS)
    model = EffectsModel(
        link, feature_totals.agg(when(request_count > 0, intercept)).first()[0] or 0.0
    )

    expected_mean = F.sum(col("expected") * col("requests")) / request_count
    smoothed_mean = (outcome_sum + prior_requests * expected_mean) / (
        request_count + prior_requests
    )
    effect = F.round(
        link.to_score(smoothed_mean) - link.to_score(expected_mean), _DECIMALS
    )
    for level in levels:
        effect_table = (
            model.predict(feature_totals)
            .groupBy(*level)
            .agg(when(request_count >= min_requests, effect).alias("effect"))
            .filter(col("effect").isNotNull())
        )
        model = EffectsModel(
            link,
            model.intercept,
            (*model.effects, materialize(effect_table, "effects")),
        )
    return model
