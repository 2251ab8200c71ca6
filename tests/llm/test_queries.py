"""Tests comparing the named queries on generated tables with reference SQL or ground truth."""

import hashlib
import html
import re

import duckdb
import pytest

from loglantern.llm import queries
from tests.llm.test_contamination import shingle_set
from tests.llm.test_repeats import brute_force_repeats
from tests.support import assert_same_rows, collect_dicts, collect_rows


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.filter_interactions, queries.FILTER_INTERACTIONS_SQL),
    ],
    ids=["vectors", "groups", "archives", "filters"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    result = query(spark, folder).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(result), collect_rows(expected))


def test_page_texts_match_article_content(spark, folder):
    expected = []
    for page in collect_dicts(queries.table(spark, folder, "pages")):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article)))
        expected.append((page["page_id"], " ".join(text.split())))
    assert_same_rows(
        queries.page_texts(spark, folder).select("page_id", "text"), expected
    )


def test_repeated_passages_match_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = collect_rows(
        queries.table(spark, folder, "documents").select("doc_id", "text", "source")
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        + (kept_bytes.decode(errors="replace"),)
        for doc_id, n_bytes, n_spans, kept_bytes in brute_force_repeats(docs, 400)
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


def test_benchmark_leaks_match_brute_force(spark, folder):
    def load_shingle_sets(table_name: str) -> list[tuple]:
        rows = collect_rows(queries.table(spark, folder, table_name))
        return [(key, shingle_set(text, 5)) for key, text, *_ in rows]

    items = load_shingle_sets("benchmark")
    expected = [
        (
            doc_id,
            item_id,
            len(item_set),
            len(item_set & doc_set),
            len(item_set & doc_set) / len(item_set),
        )
        for doc_id, doc_set in load_shingle_sets("documents")
        for item_id, item_set in items
        if len(item_set & doc_set) * 100 >= len(item_set) * 80
    ]
    assert expected
    assert_same_rows(queries.benchmark_leaks(spark, folder), expected)


def test_each_mixture_source_is_within_one_document_of_target(spark, folder):
    plan = collect_dicts(queries.source_mixture(spark, folder))
    assert all(row["taken"] <= 2 * row["size"] for row in plan)
    targets = {row["source"]: row["target"] for row in plan}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in plan)
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row["source"] == source]
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


def test_detects_held_out_toxic_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, folder).filter("held_out")
    labeled_df = scores.join(queries.table(spark, folder, "labels"), "doc_id")
    positive_rates = dict(collect_rows(labeled_df.groupBy("toxic").avg("predicted")))
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.01


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder
):
    held_out = queries.language_model_scores(spark, folder).filter("held_out")
    base_score, model_score = held_out.groupBy().sum("base_score", "score").first()
    assert 0.97 * base_score < model_score < 0
