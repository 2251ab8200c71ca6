"""Tests for the language model's token counts, gradient, and scores on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from loglantern.llm import language_model
from loglantern.llm.language_model import LanguageModelConfig, score_documents
from loglantern.llm.log_bilinear import LogBilinearModel
from tests.llm.support import DOCUMENT_SCHEMA, documents, random_text, table
from tests.support import assert_same_rows, collect_dicts, collect_rows

MODEL = LogBilinearModel(np.array([0.5, 0.3, 0.15, 0.05]), context=2, dimensions=3)
PARAMETERS = np.random.default_rng(1).normal(0, 0.5, len(MODEL.initial()))


def test_next_token_probabilities_sum_to_one():
    texts = [np.array([2, 0, next_token], np.uint16) for next_token in range(4)]
    assert np.exp(
        MODEL.log_probabilities(PARAMETERS, texts)[2::3]
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences_of_noise_contrastive_loss():
    text = np.array([1, 3, 0, 0, 2], np.uint16)
    noise_samples = np.array([0, 0, 2])
    tokens, positions = MODEL.examples([text])

    def loss(parameters: np.ndarray) -> float:
        input_embeddings, context_weights, output_embeddings, biases = MODEL._parts(
            parameters
        )
        total = 0.0
        for pos in positions:
            predicted = sum(
                input_embeddings[tokens[pos - 1 - lag]] @ context_weights[lag]
                for lag in range(2)
            )
            logits = (
                output_embeddings @ predicted + biases - math.log(len(noise_samples))
            )
            total += (
                np.logaddexp(0, -logits[tokens[pos]])
                + np.logaddexp(0, logits[noise_samples]).sum()
            )
        return total / len(positions)

    perturbations = np.eye(len(PARAMETERS)) * 1e-5
    numerical_gradient = [
        (loss(PARAMETERS + delta) - loss(PARAMETERS - delta)) / 2e-5
        for delta in perturbations
    ]
    assert MODEL.gradient(
        PARAMETERS, tokens, positions, noise_samples
    ) == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize("max_common_words", [1_000_000, 40])
def test_counts_and_unigram_scores_are_exact_for_broadcast_and_joined_words(
    spark, max_common_words
):
    rows = [(n, random_text(n, n % 30, 50) + " THE the É", None) for n in range(80)]
    rows += [
        (80, None, None),
        (81, "", None),
        (None, "w1 new", None),
        rows[2],
        (82, random_text(0, 70_000), None),
    ]
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text, _ in rows
    ]
    held_out_mask = [doc_id is not None and doc_id % 5 == 1 for doc_id, _, _ in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized_docs, held_out_mask)
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            row[0],
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            round(
                sum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                ),
                5,
            ),
        )
        for row, tokens, held_out in zip(rows, tokenized_docs, held_out_mask)
    ]
    config = LanguageModelConfig(max_common_words=max_common_words)
    scores = score_documents(
        table(spark, rows, DOCUMENT_SCHEMA), col("doc_id") % 5 == 1, config
    )
    assert_same_rows(
        [(*row[:5], round(row[5], 5)) for row in collect_rows(scores)], expected
    )


def test_scores_do_not_depend_on_which_words_are_broadcast(spark):
    docs = documents(
        spark, [f"{random_text(n, 40, 300)} the {'long' * 20} the" for n in range(100)]
    )
    partial_broadcast, full_broadcast = (
        collect_rows(
            score_documents(
                docs,
                col("doc_id") % 5 == 1,
                LanguageModelConfig(max_common_words=count),
            )
        )
        for count in (50, 1_000_000)
    )
    assert [row[-1] for row in sorted(partial_broadcast)] == pytest.approx(
        [row[-1] for row in sorted(full_broadcast)]
    )


def test_scores_match_per_token_softmax(spark, monkeypatch):
    texts = ["a a a a b b x", "a a b a b y y", "b a", "", "b new a x a"]
    counts = Counter(token for text in texts[:4] for token in [*text.split(), "end"])
    # The three frequent tokens get class IDs by descending count; all others share class 0.
    token_to_class = Counter({"a": 1, "b": 2, "end": 3})
    class_totals = np.zeros(4)
    for token in [*counts, "unknown"]:
        class_totals[token_to_class[token]] += counts[token] + 0.5
    input_embeddings, context_weights, output_embeddings, biases = MODEL._parts(
        PARAMETERS
    )

    def reference_score(text: str) -> float:
        history, score = [len(class_totals)] * 2, 0.0
        for token in [*text.split(), "end"]:
            predicted = (
                input_embeddings[history[-1]] @ context_weights[0]
                + input_embeddings[history[-2]] @ context_weights[1]
            )
            unnormalized = class_totals * np.exp(output_embeddings @ predicted + biases)
            class_id = token_to_class[token]
            score += math.log10(
                unnormalized[class_id]
                / unnormalized.sum()
                * (counts[token] + 0.5)
                / class_totals[class_id]
            )
            history.append(class_id)
        return score

    monkeypatch.setattr(language_model, "_train", lambda *_: PARAMETERS)
    config = LanguageModelConfig(context=MODEL.context, dimensions=MODEL.dimensions)
    scored_df = score_documents(documents(spark, texts), col("doc_id") == 4, config)
    scores = [row[-1] for row in sorted(collect_rows(scored_df))]
    assert scores == pytest.approx([reference_score(text) for text in texts], abs=1e-5)


def test_learns_word_order_across_shards_and_training_rounds(spark):
    rng = random.Random(3)
    texts = [
        " ".join(f"w{(start + n) % 20}" for n in range(60))
        for start in rng.choices(range(20), k=500)
    ]
    texts[1] = " ".join(rng.sample(texts[6].split(), 60))
    config = LanguageModelConfig(shard_tokens=2500, batch_size=32, learning_rate=0.02)
    scores = score_documents(documents(spark, texts), col("doc_id") % 5 == 1, config)
    held_out = {row["doc_id"]: row for row in collect_dicts(scores) if row["held_out"]}
    shuffled = held_out.pop(1)
    assert all(row["base_score"] / 3 < row["score"] < 0 for row in held_out.values())
    assert shuffled["score"] < shuffled["base_score"]


def test_handles_empty_training_set(spark):
    scores = score_documents(documents(spark, ["a b"]), lit(True))
    assert collect_rows(scores) == [(0, True, 3, 0, 0, 0.0, 0.0)]
    assert collect_rows(score_documents(documents(spark, []), lit(False))) == []
