"""CSV and text inputs and outputs, and table loads with row counts.

CSV output keeps strings byte-for-byte: no trimming of outer spaces, quotes
doubled inside quoted fields (RFC 4180), NULL as an empty field, an empty
string as ``""``, and zoneless timestamps as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}

# When reading, an unquoted empty field is NULL and a quoted empty field is
# an empty string; a NUL sentinel keeps Spark from folding the two together.
CSV_READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0000")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False, multi_line: bool = False, bad_record: str | None = None) -> DataFrame:
    """Read CSV with a header; ``multi_line`` allows line breaks inside quoted
    texts, at the price of one task per file.  With ``schema``, malformed values become NULL;
    ``bad_record`` names a further column that then holds the text of each
    record that does not fit the schema (NULL for all others).
    ``infer`` samples the data for types instead (one extra pass)."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line)
    if schema is not None:
        if bad_record:
            schema = T.StructType([*schema.fields, T.StructField(bad_record, T.StringType())])
            reader = reader.option("columnNameOfCorruptRecord", bad_record)
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV part files with one header each, replacing ``path``."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small, ordered result as one CSV file with one header.

    Only for bounded results such as a top-k mart: the rows are gathered
    into one task, which keeps their order."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_text_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row, replacing the previous output."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table's whole contents (earlier rows are gone)."""
    df.write.mode("overwrite").format(fmt).save(path)


def append_counted(df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> int:
    """Append ``df`` to the table at ``path`` (created when absent) and return
    the number of rows written.

    The count is observed while writing, so the data is read once; the
    write never merges or deduplicates."""
    obs = Observation("rows_written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


def _path_exists(spark: SparkSession, path: str) -> bool:
    """True when Spark can resolve ``path``; resolving reads only metadata."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


def audit_text_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """For each expected text file: ``present`` and ``line_count`` (header and
    blank lines included; 0 for an empty file; NULL when absent).  A last
    line without a newline counts.  A missing file is reported, never an
    error.  The expected files must have distinct file names (as the files
    of one landing folder do).

    Presence is a metadata check per expected path; the lines of all present
    files are counted in one distributed read grouped by file name."""
    present = [p for p in paths if _path_exists(spark, p)]
    expected = spark.createDataFrame(
        [(p, p.rstrip("/").rsplit("/", 1)[-1], p in present) for p in paths],
        "input string, _name string, present boolean")
    if present:
        counts = (spark.read.text(present).groupBy(F.col("_metadata.file_name").alias("_name"))
                  .agg(F.count(F.lit(1)).alias("_lines")))
        expected = expected.join(counts, "_name", "left")
    else:
        expected = expected.withColumn("_lines", F.lit(None).cast("long"))
    return expected.select(
        "input", "present",
        F.when(F.col("present"), F.coalesce(F.col("_lines"), F.lit(0))).cast("long").alias("line_count"))


def quarantine_text(spark: SparkSession, paths: list[str], marker: str, out: str) -> int:
    """Copy every line of the text files ``paths`` that contains ``marker``
    (literal, case-sensitive) to ``out``, replacing the previous output, and
    return how many lines were copied.  No match writes an empty output."""
    lines = spark.read.text(paths).where(F.col("value").contains(marker))
    obs = Observation("quarantined")
    write_text_lines(lines.observe(obs, F.count(F.lit(1)).alias("rows")), out)
    return int(obs.get["rows"])


def read_landing_text(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Raw CDR files on storage as landing lines: ``(file_name, line)``, one
    row per text line, ready for ``operators.landing.parse_lines``.  Each
    file is read in splits by many tasks; a text read carries no line
    number, so jobs that need one take it from a line listing instead."""
    return spark.read.text(paths).select(F.col("_metadata.file_name").alias("file_name"),
                                         F.col("value").alias("line"))
