"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

import corpus_pipeline
from tests.llm.support import preserves_extra_columns, random_text, table
from tests.support import collect_dicts, collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = random_text("passage", 55)
ITEM = random_text("item", 15)
LEFT = random_text("left", 30)
RIGHT = random_text("right", 30)
CLEAN_TEXTS = {n: random_text(n, 60) for n in range(200)}
TOXIC_TEXTS = {1000 + n: f"{random_text(-1 - n, 60)} grr" for n in range(60)}
PLANTED_TEXTS = {
    2000: CLEAN_TEXTS[0],
    2001: f"{CLEAN_TEXTS[1]} more",
    2002: f"{LEFT}|{PASSAGE}<one",
    2003: f"{RIGHT}:{PASSAGE}>two",
    2004: f"{random_text('leak', 30_000)} {ITEM}",
    2005: None,
    2006: "",
}


def write_corpus_folder(spark, folder, texts: dict) -> None:
    rows = [
        (n, text, None, "ab"[n % 2], text and len(text) or 0)
        for n, text in texts.items()
    ]
    labels = [(n, int(n in TOXIC_TEXTS)) for n in texts if n < 2000]
    table(spark, rows + rows[5:6], DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    expected = CLEAN_TEXTS | TOXIC_TEXTS | PLANTED_TEXTS
    write_corpus_folder(spark, tmp_path, expected)
    docs = original_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    expected_changes = [
        (TOXIC_TEXTS, {}),
        ([2000, 2001], {}),
        ([], {2002: f"{LEFT}|<one", 2003: f"{RIGHT}:>two"}),
        ([2004], {}),
    ]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        expected = {
            n: text for n, text in expected.items() if n not in dropped_ids
        } | updated_texts
        assert {row["doc_id"]: row["text"] for row in collect_dicts(docs)} == expected
        assert preserves_extra_columns(docs, original_df)
    assert docs.count() == len(expected)
    assert docs.filter("n_chars != length(text)").isEmpty()

    mixed_rows = collect_dicts(
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    )
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row["source"]] += len((row["text"] or "").split())
    # Each source has 6,030 words. Of the 18,090-word budget, a is capped at 12,060, leaving 6,030.
    assert word_counts == {"a": 12_060, "b": 6030}


def test_deduplication_keeps_null_id_texts_with_colliding_32_bit_hashes(spark):
    texts = spark.range(400_000).selectExpr("concat('text ', md5(string(id))) AS text")
    hash_groups_df = texts.groupBy(F.hash("text")).agg(
        collect_list("text").alias("pair")
    )
    pair = hash_groups_df.filter("size(pair) > 1").first()["pair"]
    docs = table(spark, [(None, text, None, "a", 0) for text in pair], DOCUMENT_SCHEMA)
    deduplicated_df = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(row["text"] for row in collect_dicts(deduplicated_df)) == sorted(pair)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus_folder(spark, tmp_path, {})
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
