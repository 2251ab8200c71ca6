"""Tests for Order MinHash: agreement with a reference implementation and similarity estimates."""

import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from loglantern.llm.fingerprints import (
    CHARACTER_PATTERN,
    OrderMinHash,
    compute_fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    preserves_extra_columns,
    documents,
    random_text,
    table,
)
from tests.support import assert_same_rows, collect_rows


def chained_hash(*values: bytes) -> int:
    """Reproduce Spark's `xxhash64`, which seeds each value's hash with the previous hash."""
    state = 42
    for value in values:
        state = xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def hash_longs(values: list[int]) -> int:
    return chained_hash(*[struct.pack("<q", value) for value in values])


def salted_hash(value: int, salt: int) -> int:
    return chained_hash(struct.pack("<q", value), struct.pack("<i", salt)) >> 32


def reference_fingerprint(text: str, minhash: OrderMinHash) -> str:
    words = re.findall(r"[^\s⺀-\U0010ffff]+|\S", text, re.ASCII)
    symbols = text if minhash.symbols == CHARACTER_PATTERN else words
    padding = [0] * max(1, minhash.k - 1)
    hashes = padding + [chained_hash(symbol.encode()) for symbol in symbols] + padding
    kmers = [
        hash_longs(hashes[n : n + minhash.k])
        for n in range(len(hashes) - minhash.k + 1)
    ]
    occurrences = Counter()
    occurrence_hashes = []
    slots = []
    for kmer in kmers:
        occurrences[kmer >> 32] += 1
        occurrence_hashes.append(salted_hash(kmer >> 32, occurrences[kmer >> 32]))
    for slot in range(minhash.slots):
        offset = slot * (2**32 // minhash.slots)
        ranked = sorted(
            range(len(kmers)), key=lambda pos: (occurrence_hashes[pos] - offset) % 2**32
        )
        selected_kmers = [kmers[pos] for pos in sorted(ranked[: minhash.picks])]
        slots.append(f"{(hash_longs(selected_kmers) >> 32) % 2**32:08x}")
    return "".join(slots)


def compute_similarities(
    spark, pairs: list[tuple], minhash: OrderMinHash = OrderMinHash()
) -> list[float]:
    left, right = (compute_fingerprint(col(name), minhash) for name in ("one", "other"))
    similarity_df = table(spark, pairs, "one string, other string").select(
        fingerprint_similarity(left, right)
    )
    return [row[0] for row in collect_rows(similarity_df)]


@pytest.mark.parametrize(
    "method",
    [
        OrderMinHash(),
        OrderMinHash(k=1, picks=3, slots=1),
        OrderMinHash(k=4, slots=7, symbols=CHARACTER_PATTERN),
    ],
    ids=["default", "single words", "characters"],
)
def test_fingerprints_match_reference_implementation(spark, method):
    texts = [
        None,
        "",
        " \n",
        "a",
        "a b a b a b a b a b",
        "x " * 500,
        "日本語の文 é😀 z",
    ]
    texts += [random_text(1, 300, vocabulary=3), random_text(2, 20_000)]
    rows = [(n % 2 or None, text, "web") for n, text in enumerate(texts + texts[3:5])]
    docs = table(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "fingerprint", lit("replaced")
    )
    result = fingerprint_documents(docs, method)
    expected = [
        (doc_id, text, reference_fingerprint(text or "", method))
        for doc_id, text, _ in rows
    ]
    assert_same_rows(result.select("doc_id", "text", "fingerprint"), expected)
    assert preserves_extra_columns(result, docs)


def test_similarity_decreases_with_edit_count(spark):
    words = random_text("edits", 2000).split()

    def replace_words(count: int) -> str:
        positions = set(random.Random(0).sample(range(len(words)), count))
        return " ".join(
            "other" if pos in positions else word for pos, word in enumerate(words)
        )

    scores = compute_similarities(
        spark,
        [(replace_words(0), replace_words(count)) for count in (0, 20, 80, 250, 2000)],
    )
    assert (
        scores[0] == 1
        and scores[-1] == 0
        and scores == sorted(set(scores), reverse=True)
    )


def test_order_and_repetition_affect_similarity_of_equal_kmer_sets(spark):
    first, second = (" ".join(f"{prefix}{n}" for n in range(500)) for prefix in "ab")
    pairs = [(f"{first} {second}", f"{second} {first}"), (first, f"{first} {first}")]
    swapped, doubled = compute_similarities(spark, pairs, OrderMinHash(k=1, slots=400))
    assert swapped == pytest.approx(0.5, abs=0.1) and doubled == pytest.approx(
        0.25, abs=0.1
    )


def test_distinguishes_texts_shorter_than_a_kmer(spark):
    assert compute_similarities(spark, [("yes", "no"), (None, ""), ("", "no")]) == [
        0,
        1,
        0,
    ]
    null_similarity = fingerprint_similarity(lit(None).cast("string"), lit("0" * 8))
    assert collect_rows(spark.range(1).select(null_similarity)) == [(None,)]


def test_long_text_is_not_truncated(spark):
    prefix = random_text("start", 150_000)
    (score,) = compute_similarities(
        spark, [(prefix, f"{prefix} {random_text('end', 50_000)}")]
    )
    assert 0.3 < score < 0.8


def test_plan_has_no_shuffle_or_python_udf(spark):
    result = fingerprint_documents(spark.range(3).select(F.hex("id").alias("text")))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)
    assert collect_rows(fingerprint_documents(documents(spark, []))) == []
