"""Five-stage pipeline that builds a training mix from a data directory's `documents` table.

Each stage takes the previous stage's output and returns the same columns. Null and empty texts
pass through the four cleaning stages unchanged, and the second stage removes duplicate rows. Extra
columns are preserved regardless of name, and empty input produces empty output. Texts are never
truncated. A score equal to the toxicity threshold is rejected; other ties go to the smaller id.
The mixing stage assigns size 0 to null and empty texts and samples them like any other document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from loglantern.llm.contamination import drop_contaminated
from loglantern.llm.jaccard import SimilarityConfig, drop_near_duplicates
from loglantern.llm.mixing import assign_cyclic_weights, mix_documents
from loglantern.llm.queries import MAX_REPEATS, MIX_BUDGET, SOURCE_WEIGHTS, table
from loglantern.llm.repeats import remove_repeats
from loglantern.llm.tasks import save
from loglantern.llm.toxicity import drop_toxic, train_toxicity
from loglantern.operators.scaling import repartition_if_few_files

# 50 words at 4 bytes each (three letters and a space), so any longer prose duplicate is detected.
MIN_REPEAT_BYTES = 200


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    model = train_toxicity(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return drop_toxic(repartition_if_few_files(docs, "doc_id"), model)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents left empty and recompute `n_chars`."""
    deduplicated_df = remove_repeats(docs, MIN_REPEAT_BYTES)
    return deduplicated_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with an item in the `benchmark` table."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight; each appears zero, one or two times."""
    return mix_documents(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, saving each result as Parquet in shared scratch space."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
