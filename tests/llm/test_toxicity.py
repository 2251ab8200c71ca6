"""Tests for the toxicity classifier, using synthetic texts with marker words for toxic content."""

import math
from collections import Counter

import numpy as np
import pytest

from loglantern.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    preserves_extra_columns,
    documents,
    random_text,
    table,
)
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    return [
        score
        for _, score, _ in sorted(
            collect_rows(score_toxicity(documents(spark, texts), model))
        )
    ]


def make_labelled_data(spark):
    texts = [
        f"{random_text(n, 20)} {'' if n % 4 else 'grr'} {random_text(-n, 9)}"
        for n in range(600)
    ]
    return documents(spark, texts), table(
        spark, [(n, int(n % 4 == 0)) for n in range(600)], LABEL_SCHEMA
    )


def test_sparse_model_classifies_unseen_texts_without_truncation(spark):
    model = train_toxicity(
        *make_labelled_data(spark), TrainingConfig(shard_bytes=60_000)
    )
    long_text = random_text("long", 50_000)
    toxic = [f"{random_text('a', 30)} GRR!", f"{long_text} grr"]
    clean = [random_text("b", 30), long_text, "", None]
    assert (
        min(score_texts(spark, model, toxic))
        > 0.3
        > max(score_texts(spark, model, clean))
    )
    assert len(model.weights) < 100

    docs_df = documents(spark, [*toxic, *clean])
    filtered_df = drop_toxic(docs_df, model)
    assert sorted(collect_rows(filtered_df.select("doc_id"))) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert preserves_extra_columns(filtered_df, docs_df)


def test_learns_skip_gram_when_unigrams_and_bigrams_are_uninformative(spark):
    texts = [
        f"{('you', 'fool')[n % 2]} w{n} {('fool', 'you')[n % 2]}" for n in range(1000)
    ]
    labels_df = table(spark, [(n, 1 - n % 2) for n in range(1000)], LABEL_SCHEMA)
    model = train_toxicity(documents(spark, texts), labels_df)
    toxic_score, clean_score = score_texts(
        spark, model, ["you utter fool", "fool me you"]
    )
    assert toxic_score > 0.8 and clean_score < 0.2


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_rows(spark):
    docs_df, labels_df = make_labelled_data(spark)
    dirty_labels_df = table(
        spark, [(None, 1), (1, None), (0, 0), (9999, 1)], LABEL_SCHEMA
    )
    dirty_docs_df = table(
        spark, [(None, "grr", None), (8888, None, None)], DOCUMENT_SCHEMA
    )
    baseline = train_toxicity(docs_df, labels_df)
    model = train_toxicity(
        docs_df.union(docs_df).union(dirty_docs_df).repartition(3),
        labels_df.union(dirty_labels_df),
    )
    assert dict(zip(baseline.features, baseline.weights)) == dict(
        zip(model.features, model.weights)
    )


def test_empty_training_set_gives_scores_of_one_half(spark):
    model = train_toxicity(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert np.allclose(score_texts(spark, model, ["any", None]), 0.5)
    assert score_texts(spark, model, []) == []


def reference_ftrl(
    examples: list[tuple[str, int]], texts: list[str], config: TrainingConfig
) -> list[float]:
    """Train on `examples` in order, then score `texts`.

    Applies the published FTRL update one feature at a time, without feature hashing.
    """
    z, squared_grad_sums = Counter(), Counter()

    def extract_features(text: str) -> dict[tuple, float]:
        words = text.split()
        pairs = [(gap, *pair) for gap in (1, 2) for pair in zip(words, words[gap:])]
        return dict.fromkeys([(), *zip(words)], 1.0) | dict.fromkeys(
            pairs, config.pair_value
        )

    def compute_weight(feature: tuple) -> float:
        excess = max(abs(z[feature]) - (config.l1 if feature else 0), 0)
        inverse_rate = (
            config.beta + math.sqrt(squared_grad_sums[feature])
        ) / config.alpha
        return -math.copysign(excess, z[feature]) / (inverse_rate + config.l2)

    def predict_proba(text: str) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(feature) * x
                    for feature, x in extract_features(text).items()
                )
            )
        )

    for text, label in examples:
        error = predict_proba(text) - label
        for feature, value in extract_features(text).items():
            updated_sum = squared_grad_sums[feature] + (error * value) ** 2
            sigma = (
                math.sqrt(updated_sum) - math.sqrt(squared_grad_sums[feature])
            ) / config.alpha
            z[feature] += error * value - sigma * compute_weight(feature)
            squared_grad_sums[feature] = updated_sum
    return [predict_proba(text) for text in texts]


def test_scores_match_reference_ftrl(spark):
    rows = [
        (random_text(n, 6, 40) + " grr" * (n % 3 == 0), int(n % 3 == 0))
        for n in range(120)
    ]
    config = TrainingConfig(l1=0.4, alpha=0.5)
    rng = np.random.default_rng(0)
    labels_df = table(
        spark, [(n, label) for n, (_, label) in enumerate(rows)], LABEL_SCHEMA
    )
    model = train_toxicity(
        documents(spark, [text for text, _ in rows]), labels_df, config
    )
    order = [n for _ in range(config.epochs) for n in rng.permutation(len(rows))]
    unseen_texts = [random_text(-n, 8, 40) + " grr" * (n % 2) for n in range(1, 20)]
    expected = reference_ftrl([sorted(rows)[n] for n in order], unseen_texts, config)
    assert score_texts(spark, model, unseen_texts) == pytest.approx(expected, abs=1e-4)


def test_score_equal_to_threshold_is_toxic(spark):
    untrained_model = train_toxicity(
        documents(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    docs_df = documents(spark, ["any"])
    assert collect_rows(score_toxicity(docs_df, untrained_model, threshold=0.5)) == [
        (0, 0.5, 1)
    ]
    assert drop_toxic(docs_df, untrained_model, threshold=0.5).isEmpty()
