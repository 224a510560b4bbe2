"""Explicit schemas of the usage tables.

Schemas are declared rather than inferred: one malformed value would turn an
inferred timestamp or double column into a string, so inferred types would
depend on how dirty a file happens to be.
"""

from pyspark.sql import types as T

SUBSCRIBERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("plan", T.StringType()),
])

USAGE_RAW = T.StructType([
    T.StructField("trx_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("usage_mb", T.DoubleType()),
    T.StructField("network", T.StringType()),
])

USAGE_FACT = T.StructType([
    T.StructField("trx_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("usage_mb", T.DoubleType()),
    T.StructField("network", T.StringType()),
])

LANDING_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("switch_code", T.StringType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

USAGE_MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampNTZType()),
    T.StructField("value", T.BinaryType()),
])

ETL_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("logical_date", T.DateType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

ETL_RECORDS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("usage_mb", T.LongType()),
    T.StructField("network", T.StringType()),
])

SOURCE_PULLS = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("values", T.ArrayType(T.LongType())),
])

#: Ranked mart of subscriber groups, as exported to CSV.
MART = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("total_usage_mb", T.DoubleType()),
])

TABLES = {
    "subscribers": SUBSCRIBERS,
    "usage_raw": USAGE_RAW,
    "landing_files": LANDING_FILES,
    "landing_lines": LANDING_LINES,
    "usage_messages": USAGE_MESSAGES,
    "etl_batches": ETL_BATCHES,
    "etl_records": ETL_RECORDS,
    "source_pulls": SOURCE_PULLS,
}
