"""The stored warehouse: the five star tables as Parquet folders under one root.

Each table is replaced as a whole on every store (never appended), read back under
its declared schema, registered as a view under its own name for SQL, and exported
as CSV for analysts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from claimwise.schemas import STAR_SCHEMAS
from claimwise.sources.csv import read_csv_extract, write_csv
from claimwise.sources.tables import check_schema, read_parquet_table


# Takes about a fifth less space than Spark's default, for little time.
COMPRESSION = "zstd"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def store_table(df: DataFrame, root: str, name: str) -> None:
    """Replace the stored table `name` with `df`, checked against its declared schema."""
    check_schema(df, STAR_SCHEMAS[name], name).write.mode("overwrite").parquet(
        table_path(root, name), compression=COMPRESSION
    )


def store_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Replace every given star table, one after the other."""
    for name, df in tables.items():
        store_table(df, root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored star table, checked against its declared schema."""
    return read_parquet_table(spark, table_path(root, name), STAR_SCHEMAS[name], name)


def keep_previous(spark: SparkSession, root: str, name: str, folder: str) -> None:
    """Copy a stored table, if there is one, to `<root>/<folder>` before it is replaced."""
    try:
        stored = read_table(spark, root, name)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        store_table(stored, table_path(root, folder), name)


def open_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All five stored tables, each also registered as a temporary view of its name."""
    tables = {name: read_table(spark, root, name) for name in STAR_SCHEMAS}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def query_warehouse(spark: SparkSession, root: str, sql: str) -> DataFrame:
    """Answer a SQL text against the stored tables, addressed by their names."""
    open_warehouse(spark, root)
    return spark.sql(sql)


def export_csv(tables: dict[str, DataFrame], root: str, compression: str = "none") -> None:
    """Write each table as a CSV folder `<root>/<name>`, replacing the previous export.

    Header, comma separated, LF line ends, minimal quoting with doubled quotes, null
    and empty text as an empty field, money with two decimals, dates yyyy-MM-dd. The files are
    plain text unless a `compression` is given.
    """
    for name, df in tables.items():
        write_csv(df, table_path(root, name), "\n", compression)


def read_exports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The CSV exports of the five tables read back as text, by table name."""
    return {
        name: read_csv_extract(spark, table_path(root, name), _text_schema(name), None)
        for name in STAR_SCHEMAS
    }


def _text_schema(name: str) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in STAR_SCHEMAS[name].fields])
