"""Reading tables under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimwise.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it under another type."""


def check_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the declared columns in order, failing if one is absent or mistyped."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*schema.fieldNames())


def read_parquet_table(spark: SparkSession, path: str, schema: StructType, name: str) -> DataFrame:
    """Read a Parquet table and check it against its declared schema.

    Only the Parquet footers are read here; filters and column pruning of later
    steps still reach the scan.
    """
    return check_schema(spark.read.parquet(path), schema, name)


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three raw extracts stored as `<root>/<name>.parquet`, by name."""
    return {
        name: read_parquet_table(spark, f"{root}/{name}.parquet", schema, name)
        for name, schema in RAW_SCHEMAS.items()
    }
