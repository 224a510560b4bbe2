"""Landing-file jobs: parsing against a plain-Python CSV reading, and the
audit, quarantine and lag reports against SQL oracles."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest
from pyspark.sql import types as T
from usagelake.sources.files import read_csv

HEADER = "trx_id,user_id,event_time,usage_mb,network"
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def parse_by_hand(file_name, line_no, line):
    text = line[:-1] if line.endswith("\r") else line
    if text.strip() == "" or text == HEADER:
        return None
    fields = next(csv.reader([text]))
    nulls = (None,) * 5
    if len(fields) != 5:
        return (file_name, line_no, *nulls, False)
    fields = [f if f != "" else None for f in fields]
    usage = fields[3]
    if usage is not None and usage != "NA" and not DECIMAL.match(usage):
        return (file_name, line_no, *nulls, False)
    value = float(usage) if usage not in (None, "NA") else None
    return (file_name, line_no, fields[0], fields[1], fields[2], value, fields[4], True)


def _time(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text and len(text) == 19 else None
    except ValueError:
        return None


def _parsed(con):
    raw = con.execute("SELECT file_name, line_no, line FROM landing_lines").fetchall()
    return [(line, row) for *key, line in raw if (row := parse_by_hand(*key, line)) is not None]


def test_csv_records_that_do_not_fit_keep_their_text(spark, tmp_path):
    # Made-up file with a text in a number column.
    (tmp_path / "a.csv").write_text("id,mb\n1,2.5\n2,much\n3,\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("mb", T.DoubleType())])
    rows = read_csv(spark, str(tmp_path), schema, bad_record="bad").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 2.5, None), (2, None, "2,much"), (3, None, None)]

