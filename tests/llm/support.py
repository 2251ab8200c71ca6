"""Small DataFrames for testing the training-data operators. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
COLLIDING_COLUMNS = "row text_low data spans cut node score size copies weight n block label digest".split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from `rows`, with extra columns to expose column name collisions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df.withColumns(
        {
            name: lit("extra")
            for name in COLLIDING_COLUMNS
            if name not in struct_type.names
        }
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words; texts with different seeds share no passages."""
    rng = random.Random(repr(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def preserves_extra_columns(result: DataFrame, original: DataFrame) -> bool:
    """Return whether `result` has the columns of `original`, with the colliding ones unchanged."""
    is_unchanged = concat(*COLLIDING_COLUMNS) == "extra" * len(COLLIDING_COLUMNS)
    return result.columns == original.columns and result.where(~is_unchanged).isEmpty()
