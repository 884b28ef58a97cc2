"""Reading the taxi-zone lookup, as CSV text or as a table of that text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.schemas import MISSING_VALUE_TOKENS, ZONE_LOOKUP_SCHEMA, ZONE_TEXT_COLUMNS


def null_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace exact missing-value tokens with NULL in the given text columns.

    Only whole-value matches count; other text is kept byte for byte.
    """
    columns = ZONE_TEXT_COLUMNS if columns is None else columns
    tokens = F.array(*[F.lit(t) for t in MISSING_VALUE_TOKENS])
    return df.withColumns(
        {c: F.when(~F.array_contains(tokens, F.col(c)), F.col(c)) for c in columns}
    )


def zone_lookup(df: DataFrame) -> DataFrame:
    """The delivered lookup table (text as in the CSV), tokens as NULL."""
    return null_tokens(df.select(*[F.col(f.name).cast(f.dataType) for f in ZONE_LOOKUP_SCHEMA.fields]))


def read_zone_lookup_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup stored as Parquet text columns and null out the tokens."""
    return zone_lookup(spark.read.parquet(path))


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup CSV (header, quoted fields with doubled quotes).

    Text columns are read as strings and tokens are nulled afterwards, because
    the CSV reader's ``nullValue`` accepts a single token only.
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", None)
        .option("emptyValue", "")
        .schema(ZONE_LOOKUP_SCHEMA)
        .csv(path)
    )
    return null_tokens(raw)
