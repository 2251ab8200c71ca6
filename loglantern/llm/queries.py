"""Named queries over a data folder, each a function of `(spark, folder)` that returns a DataFrame.

The folder contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each stored as
`<name>.parquet`. The DuckDB SQL statements are simple reference implementations of the queries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, make_valid_utf8, sha2, size

from loglantern.llm.clustering import KMeansConfig, cluster_vectors
from loglantern.llm.contamination import find_contamination
from loglantern.llm.extraction import extract_main_text, fit_weights
from loglantern.llm.filter_audit import audit_filters, build_quality_filters
from loglantern.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from loglantern.llm.language_model import score_documents
from loglantern.llm.mixing import assign_cyclic_weights, plan_mixture
from loglantern.llm.repeats import find_repeats
from loglantern.llm.toxicity import score_toxicity, train_toxicity
from loglantern.llm.vector_search import quantize, search_top_k
from loglantern.llm.warc import read_headers, resolve_revisits, write_archives
from loglantern.operators.scaling import repartition_if_few_files
from loglantern.queries.inputs import table_path
from loglantern.session import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2.0

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 1) + 1),
        lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM firsts
"""

FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS t,
           regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w
    FROM documents
), verdicts AS (
    SELECT part, quality, toxic, concat(
        if(len(w) < 100, 'A', ''),
        if(100 * len(list_distinct(w)) < 80 * len(w), 'B', ''),
        if(100 * len(regexp_extract_all(t, '[A-Z]')) > 10 * length(t), 'C', ''),
        if(regexp_matches(t, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY t), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, step::INT AS step,
           filter_order[step] AS own, filter_order[:step - 1] AS earlier
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), counts AS (
    SELECT part, filter_order, step, own,
           count(*) FILTER (NOT gone AND NOT fails) AS kept,
           count(*) FILTER (NOT gone AND fails) AS removed,
           count(*) FILTER (gone AND fails) AS redundant,
           count(*) FILTER (failed = own) AS unique_fails,
           count(*) FILTER (NOT gone AND fails AND quality = 1) AS good_lost,
           count(*) FILTER (NOT gone AND fails AND toxic = 1) AS toxic_lost
    FROM (
        SELECT *, contains(failed, own) AS fails, translate(failed, earlier, '') <> failed AS gone
        FROM verdicts, steps
    ) GROUP BY ALL
)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley FROM counts
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data folder."""
    return spark.read.parquet(table_path(folder, name))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document for a 150% budget and source weights of 3, 1, 2."""
    docs = table(spark, folder, "documents")
    plan = plan_mixture(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = table(spark, folder, "pages")
    return extract_main_text(pages, fit_weights(pages))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return each document's text and removal counts.

    In the remaining `text`, partially removed UTF-8 characters are replaced with U+FFFD.
    """
    return find_repeats(table(spark, folder, "documents"), length=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels from training."""
    docs = table(spark, folder, "documents")
    held_out = _is_in_fold(2, 4)
    model = train_toxicity(docs, table(spark, folder, "labels").filter(~held_out))
    scores = score_toxicity(
        repartition_if_few_files(docs.select("doc_id", "text"), "doc_id"),
        model,
        threshold=0.3,
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    vectors = table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64).alias("embedding")
    )
    return search_top_k(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20, exclude_self=True
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find contaminated (document, benchmark item) pairs and the fraction of the item contained."""
    leaks = find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return leaks.withColumn("containment", col("n_shared") / col("n_shingles"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity of 4-word shingles."""
    return find_near_duplicate_groups(
        table(spark, folder, "documents"), SimilarityConfig(width=4, percent=85)
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read them back and list the records."""
    path = new_scratch_path(spark, "archives")
    write_archives(
        repartition_if_few_files(table(spark, folder, "pages")),
        path,
        min_revisit_bytes=100,
    )
    return resolve_revisits(read_headers(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every document's log10 probability, holding out a fifth of them from training."""
    return score_documents(
        table(spark, folder, "documents"), held_out=_is_in_fold(1, 5)
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return cluster assignments and compactness after ten k-means iterations with k = 8."""
    config = KMeansConfig(clusters=8, dimensions=64, rounds=10, scale=1024, seed=3)
    return cluster_vectors(table(spark, folder, "embeddings"), config).drop("centroid")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, what each of five quality filters removes in all 120 orderings."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels")
    label_conditions = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    return audit_filters(
        repartition_if_few_files(docs, "doc_id"),
        build_quality_filters(),
        col("lang"),
        labels,
        label_conditions,
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
