"""JSON usage messages: encoding rows and decoding payload bytes.

Decoding stays in the JVM.  ``from_json`` reads the fields as ``VARIANT`` so
the JSON type of each field is known exactly: a user id must be a JSON
string and usage a JSON number (NaN included, as the producer's JSON
library writes it), while a quoted number, ``null`` or a missing field is
rejected.  Invalid UTF-8 is caught before parsing, so a bad byte never
raises inside a task.  Of a repeated field the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARSE_SCHEMA = "array<struct<trx_id variant, user_id variant, event_time variant, usage_mb variant>>"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

#: Spellings of infinity that Spark's parser takes although no JSON library writes them.
_ODD_INFINITY = r"INF|\+I"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

#: Reasons a message is rejected, in the order they are checked.
REASON_UTF8 = "invalid UTF-8"
REASON_JSON = "invalid JSON or not an object"
REASON_USER = "user_id missing or not a string"
REASON_USAGE = "usage_mb missing or not a number"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_usage(trx_id="trx_id", user_id="user_id", event_time="event_time",
                 usage_mb="usage_mb") -> Column:
    """UTF-8 JSON bytes of one object with exactly the four message fields;
    NULL fields are written as JSON ``null``."""
    body = F.struct(_col(trx_id).alias("trx_id"), _col(user_id).alias("user_id"),
                    _col(event_time).alias("event_time"), _col(usage_mb).alias("usage_mb"))
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")


def _string_field(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _has_odd_infinity(text: Column) -> Column:
    """``INF``, ``+INF``, ``-INF`` or ``+Infinity`` outside a JSON string.
    Only texts that hold such letters at all are searched closely."""
    suspect = text.contains("INF") | text.contains("+I")
    return F.when(suspect, F.regexp_replace(text, F.lit(_JSON_STRING), F.lit("")).rlike(_ODD_INFINITY)).otherwise(False)


def with_decoded_usage(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` plus the decoded message fields of its ``value`` bytes.

    Added columns: ``trx_id``, ``user_id``, ``event_time`` (text when the
    JSON value is a string, else NULL), ``usage_mb`` (double when a JSON
    number, else NULL), ``valid`` (accepted) and ``reason`` (first failed
    check, NULL when accepted).  A payload that is not valid UTF-8 or not
    one JSON object gives NULL fields.

    The payload is parsed once: each step is its own projection, and Spark
    keeps projections apart when merging them would repeat the JSON parse
    for every field that reads it."""
    text = F.col(value).cast("string")
    utf8 = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    step1 = df.withColumn("_utf8", utf8).withColumn("_text", F.when(F.col("_utf8"), text))
    # Inside brackets the parser must read to the end, and a second value shows.
    step2 = step1.withColumn("_json", F.from_json(F.concat(F.lit("["), "_text", F.lit("]")), _PARSE_SCHEMA,
                                                  {"allowSingleQuotes": "false"}))
    j = F.col("_json")
    trimmed = F.btrim(F.col("_text"), F.lit(" \t\n\r"))
    is_object = F.coalesce(F.col("_utf8") & ~_has_odd_infinity(F.col("_text")) & (F.size(j) == 1) & F.get(j, F.lit(0)).isNotNull()
                 & trimmed.startswith(F.lit("{")) & trimmed.endswith(F.lit("}")), F.lit(False))
    step3 = step2.withColumn("_object", is_object).withColumn("_obj", F.when(F.col("_object"), F.get(j, F.lit(0))))
    obj = F.col("_obj")
    usage_is_number = F.coalesce(F.schema_of_variant(obj["usage_mb"]).rlike(_NUMERIC_TYPES), F.lit(False))
    step4 = step3.select(
        *df.columns, "_utf8", "_object",
        _string_field(obj["trx_id"]).alias("trx_id"),
        _string_field(obj["user_id"]).alias("user_id"),
        _string_field(obj["event_time"]).alias("event_time"),
        usage_is_number.alias("_number"),
        F.when(usage_is_number, F.variant_get(obj["usage_mb"], "$", "double")).alias("usage_mb"))
    reason = (F.when(~F.col("_utf8"), F.lit(REASON_UTF8))
              .when(~F.col("_object"), F.lit(REASON_JSON))
              .when(F.col("user_id").isNull(), F.lit(REASON_USER))
              .when(~F.col("_number"), F.lit(REASON_USAGE)))
    return (step4.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .drop("_utf8", "_object", "_number"))
