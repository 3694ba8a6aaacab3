"""CSV extracts: reading delivered files in file order, and writing extracts and exports.

Every column of a delivered extract is read as text under a declared schema, and each file's
header must name its columns. Values are not trimmed, and the missing-value tokens of the
extracts become null.

Large files are split between tasks, though a quoted value may hold line breaks. A line with an
odd number of quotes opens or closes such a value, so these lines come in pairs, and the lines
from one to the other are one record. One pass finds the blocks of the files, how many lines each
has and which of them are odd; that small table gives every line its position in the extract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwise.functions import null_if_missing
from claimwise.session import stored

PARSE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# A compressed file can't be split between tasks, so it holds no more records than this.
COMPRESSED_FILE_RECORDS = 1_000_000


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files, each with its file, its block and a number that grows within the block."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value",
    )


def _blocks(lines: DataFrame) -> DataFrame:
    """One stored row per block: its first line's number, the lines before it in the extract (files
    in path order), and the numbers of its lines with an odd number of quotes."""
    odd = (F.length("value") - F.length(F.translate("value", '"', ""))) % 2 == 1
    found = lines.groupBy("file", "block").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.collect_list(F.when(odd, F.col("at"))).alias("odd"))
    before = F.sum("n").over(Window.orderBy("file", "block")) - F.col("n")
    return stored(found.withColumn("before", before).drop("n"), "csv-blocks")


def _long_records(blocks: DataFrame) -> DataFrame:
    """(line, start) for every line of a record with line breaks, start being the record's first line."""
    line = F.col("before") + F.col("at") - F.col("first")
    in_file = Window.partitionBy("file").orderBy("line")
    odd = blocks.select("file", "before", "first", F.explode("odd").alias("at")).select("file", line.alias("line"))
    pairs = odd.select("file", "line", F.row_number().over(in_file).alias("n"), F.lead("line").over(in_file).alias("end")).where("n % 2 = 1")
    unclosed = F.raise_error(F.concat(F.lit("a quoted value is never closed in "), "file")).cast("long")
    return pairs.select(F.explode(F.sequence("line", F.coalesce("end", unclosed))).alias("line"), F.col("line").alias("start"))


def _record_text(value: Column) -> Column:
    """A record without its line end. Where that is CR and LF, so is a line feed within a quoted value."""
    body = F.replace(value.substr(F.lit(1), F.length(value) - 1), F.lit("\r\n"), F.lit("\n"))
    return F.when(value.endswith("\r"), body).otherwise(value)


def read_csv_extract(spark: SparkSession, path: str, schema: StructType,
                     order_col: str | None = "source_order") -> DataFrame:
    """Read CSV files with a header under an all-text schema, in file order.

    `order_col` (bigint) increases strictly with position: files in path order, then lines within
    a file. It does not depend on how the files are split. Blank lines are skipped.
    """
    lines = _lines(spark, path)
    blocks = _blocks(lines)
    header = F.translate("value", '"\r\ufeff', "")
    differs = F.raise_error(F.concat(F.lit("unexpected header in "), "file", F.lit(": "), header)).cast("boolean")
    is_header = (F.col("block") == 0) & (F.col("at") == F.col("first"))
    data = (
        lines.join(blocks.drop("odd"), ["file", "block"])
        .where(F.when(is_header, F.when(header == ",".join(schema.fieldNames()), F.lit(False)).otherwise(differs)).otherwise(F.lit(True)))
        .select((F.col("before") + F.col("at") - F.col("first")).alias("line"), "value")
    )
    long = _long_records(blocks)
    parts = F.array_sort(F.collect_list(F.struct("line", "value")))
    joined = data.join(long, "line").groupBy("start").agg(F.array_join(parts["value"], "\n").alias("value"))
    records = data.join(long, "line", "left_anti").unionByName(joined.withColumnRenamed("start", "line"))
    fields = ", ".join(f"`{name}` string" for name in schema.fieldNames())
    parsed = (records.select("line", _record_text(F.col("value")).alias("value")).where("value != ''")
              .select("line", F.from_csv("value", fields, PARSE_OPTIONS).alias("record")))
    values = [null_if_missing(F.col("record")[name]).alias(name) for name in schema.fieldNames()]
    return parsed.select(*([F.col("line").alias(order_col)] if order_col else []), *values)


def write_csv(df: DataFrame, path: str, line_sep: str = "\n", compression: str = "none") -> None:
    """Write a CSV folder with a header, replacing what is there.

    A field is quoted only when it holds a comma, quote or line break, and quotes are
    doubled; null and the empty string are both an empty field; values are not
    trimmed; dates are yyyy-MM-dd and money keeps its two decimals. With `compression` (such as
    gzip) the files hold the same text in less space; `read_csv_extract` reads both.
    """
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS).option("lineSep", line_sep)
    if compression != "none":
        writer = writer.option("maxRecordsPerFile", COMPRESSED_FILE_RECORDS)
    writer.csv(path, compression=compression)


def write_ordered_csv(df: DataFrame, path: str, order_col: str, line_sep: str = "\r\n",
                      drop_order: bool = True, compression: str = "none") -> None:
    """Write rows as CSV files whose path order and line order follow `order_col`.

    The global sort range-partitions the rows, so part file i holds the i-th range of
    `order_col`; no task holds more than one range.
    """
    ordered = df.orderBy(order_col)
    if drop_order:
        ordered = ordered.drop(order_col)
    write_csv(ordered, path, line_sep, compression)
