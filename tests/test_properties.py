"""Randomised agreement checks: thousands of generated inputs, each batch
run as one Spark job and compared with a plain-Python reading.  All inputs
are made up by the generators below."""

from __future__ import annotations

import csv
import io
import json
import math
import random

from comparing import assert_same_rows
from test_streaming import decode_by_hand
from usagelake.functions.measures import mb_to_gb_exact
from usagelake.functions.messages import with_decoded_usage

ALPHABET = ['a', 'Z', '0', '7', ' ', ',', '"', '-', '.', ':', 'é', '_']


def _field(rnd: random.Random) -> str:
    kind = rnd.random()
    if kind < 0.15:
        return ""
    if kind < 0.25:
        return "NA"
    if kind < 0.5:
        return f"{rnd.uniform(-500, 5000):.{rnd.randint(0, 3)}f}"
    return "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 12)))


def _line(rnd: random.Random) -> str:
    fields = [_field(rnd) for _ in range(rnd.choice([1, 3, 4, 5, 5, 5, 5, 6, 7]))]
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    text = buf.getvalue()
    if rnd.random() < 0.1:
        text += "\r"
    return text


def _json_value(rnd: random.Random):
    return rnd.choice([
        lambda: "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 8))),
        lambda: rnd.randint(-10**6, 10**6),
        lambda: round(rnd.uniform(-100, 1000), rnd.randint(0, 4)),
        lambda: float("nan"),
        lambda: None,
        lambda: rnd.random() < 0.5,
        lambda: {"x": 1},
        lambda: [1, 2],
        lambda: "450.01",
    ])()


def _message(rnd: random.Random) -> bytes:
    obj = {}
    for key in ("trx_id", "user_id", "event_time", "usage_mb", "cell_id"):
        if rnd.random() < 0.85:
            obj[key] = _json_value(rnd) if rnd.random() < 0.4 else (
                f"U{rnd.randint(0, 99):08d}" if key == "user_id" else
                round(rnd.uniform(5, 500), 2) if key == "usage_mb" else f"{key}-{rnd.randint(0, 9)}")
    text = json.dumps(obj)
    roll = rnd.random()
    if roll < 0.05:
        return text[: rnd.randint(0, len(text))].encode("utf-8")
    if roll < 0.08:
        return b"\xff" + text.encode("utf-8")
    if roll < 0.1:
        return json.dumps([obj]).encode("utf-8")
    return text.encode("utf-8")


def test_random_messages_decode_like_the_json_library(spark):
    rnd = random.Random(7)
    payloads = [_message(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, value binary")
    got = [(r.id, r.trx_id, r.user_id, r.event_time, r.usage_mb, r.valid)
           for r in with_decoded_usage(df).collect()]
    expected = [(i, *decode_by_hand(p)) for i, p in enumerate(payloads)]
    assert_same_rows(got, expected)


def test_random_megabytes_round_half_even(spark):
    rnd = random.Random(3)
    values = [rnd.randint(-10**7, 10**9) for _ in range(5000)] + [k * 5 * 1024 // 1000 for k in range(1, 400)]
    values += [128, 384, 3200, 1500, 0, -128]
    df = spark.createDataFrame([(v,) for v in values], "mb long")
    got = [r[0] for r in df.select(mb_to_gb_exact("mb")).collect()]
    assert got == [round(v / 1024, 2) for v in values]
    assert not any(math.isnan(g) for g in got)


def _time_text(rnd: random.Random) -> str:
    y = rnd.choice([2024, 2026, 999, 12026])
    mo, d = rnd.randint(0, 13), rnd.randint(0, 32)
    h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
    text = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
    roll = rnd.random()
    if roll < 0.1:
        text = text.replace(" ", "T")
    elif roll < 0.2:
        text = " " + text
    elif roll < 0.25:
        text = text[:-3]
    elif roll < 0.3:
        text = text.replace("-", "/")
    return text


def test_random_event_times_parse_like_strptime(spark):
    import datetime as dt
    import re
    rnd = random.Random(11)
    texts = [_time_text(rnd) for _ in range(4000)]

    def by_hand(t):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
            return None
        try:
            return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    from usagelake.functions.timefmt import parse_event_time
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = [(r.id, r[1]) for r in df.select("id", parse_event_time("t")).collect()]
    assert_same_rows(got, [(i, by_hand(t)) for i, t in enumerate(texts)])
