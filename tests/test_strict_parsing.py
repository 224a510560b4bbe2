"""Hostile landing lines, messages and times. All of them are made up."""

import pytest
from pyspark.sql import functions as F
from usagelake.functions.messages import with_decoded_usage
from usagelake.functions.timefmt import valid_event_time
from usagelake.streaming import jobs


@pytest.mark.parametrize("text, valid", [
    ('{"user_id": "U", "usage_mb": 5}', True), (' {"user_id": "U", "usage_mb": NaN}\n', True),
    ('{"user_id": "U", "usage_mb": 5} {"x": 2}', False), ('{"user_id": "U", "usage_mb": 5} junk}', False),
    ("{'user_id': 'U', 'usage_mb': 5}", False), ('{"user_id": "U", "usage_mb": 5}, {}', False), ("{}", False), ("", False)])
def test_one_json_object(spark, text, valid):
    row = with_decoded_usage(spark.createDataFrame([(text.encode(),)], "value binary")).first()
    assert row.valid == valid


def test_time_with_line_break(spark):
    times = spark.createDataFrame([("2026-03-01 10:00:00",), ("2026-03-01 10:00:00\n",)], "t string")
    assert [r[0] for r in times.select(valid_event_time("t")).collect()] == [True, False]


def test_streams_read_a_table_of_several_files(spark, sf_small, tmp_path):
    messages = spark.read.parquet(f"{sf_small}/usage_messages.parquet")
    huge = messages.limit(1).withColumn("value", F.encode(F.lit('{"user_id": "Uhuge", "usage_mb": 1e13}'), "UTF-8"))
    messages.union(huge).repartition(3).write.parquet(str(tmp_path / "usage_messages.parquet"))
    one = {r.user_id: tuple(r) for r in jobs.stream_alert_counts_per_user(spark, sf_small).collect()}
    several = {r.user_id: tuple(r) for r in jobs.stream_alert_counts_per_user(spark, str(tmp_path)).collect()}
    assert several.pop("Uhuge")[1:] == (1, 1, 1e13)
    assert one == several and one
