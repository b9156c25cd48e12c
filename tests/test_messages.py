import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F
from pinglake import jobs
from pinglake.functions.time import parse_iso_timestamp

TOPIC = "couriers/location/v1"
ISO = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(Z|[+-]\d{2}:\d{2})?")


def iso(text):
    """Timestamp rules written independently with Python's datetime."""
    if not isinstance(text, str):
        return None
    mt = ISO.fullmatch(text)
    if not mt:
        return None
    day, hh, mm, ss, frac, zone = mt.groups()
    try:
        d = dt.date.fromisoformat(day)
        t = dt.datetime(d.year, d.month, d.day, int(hh or 0), int(mm or 0), int(ss or 0),
                        int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def whole(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        v = v.strip(" \t\r\n")
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v, re.ASCII):
            return None
    try:
        d = Decimal(str(v)) if not isinstance(v, float) else Decimal(repr(v))
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    i = int(d)
    return i if -2**63 <= i < 2**63 else None


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip(" \t\r\n")
        words = ("nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t, re.ASCII) or t.lower() in words:
            return float(t)
        return None
    return None


def expected_pings(rows):
    out = {}
    for r in rows:
        if r.topic != TOPIC:
            continue
        try:
            text = bytes(r.value).decode("utf-8") if r.value is not None else None
        except UnicodeDecodeError:
            text = None
        if text is None:
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        ts = obj.get("timestamp")
        seq = r.offset * 1024 + r.partition
        t = iso(ts)
        out[seq] = (whole(obj.get("order_id")), whole(obj.get("deliverer_id")),
                    obj.get("delivery_state") if isinstance(obj.get("delivery_state"), str) else None,
                    t, number(obj.get("latitude")), number(obj.get("longitude")), text, t.date() if t else None)
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) < 1e-9
    return a == b


def test_timestamp_forms(spark):
    # Timestamp texts made up for the test.
    texts = ["2024-01-01T10:00:00", "2024-01-01T10:00:00.123456", "2024-01-01T10:00:00.123Z",
             "2024-01-01T10:00:00+02:00", "2024-01-01", "2024-02-30", "2150", "10:00", "start",
             "2024-01-01 10:00", "2024-01-01T23:30:00-01:00", "1772934923241", None, "soon"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("t"))).collect()]
    assert got == [iso(t) for t in texts]
    assert got[3] == dt.datetime(2024, 1, 1, 8, 0) and got[10] == dt.datetime(2024, 1, 2, 0, 30)


def _messages(spark, values):
    return spark.createDataFrame(
        [(0, i, v, TOPIC, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)],
        "partition int, offset bigint, value binary, topic string, published_at timestamp_ntz")


def test_decode_payload_all_topics(spark, sf001):
    rows = jobs.decode_payload(spark, sf001).collect()
    raw = {(r.topic, r.partition, r.offset): r.value for r in jobs._messages(spark, sf001).collect()}
    assert len(rows) == len(raw)
    for r in rows:
        v = raw[(r.topic, r.partition, r.offset)]
        try:
            text = bytes(v).decode("utf-8") if v is not None else None
        except UnicodeDecodeError:
            text = None
        assert r.valid_utf8 == (text is not None) and r.text == text


def test_with_ingest_seq_unique_per_topic(spark, sf001):
    df = jobs.with_ingest_seq(spark, sf001)
    assert df.groupBy("topic", "ingest_seq").count().where("count > 1").count() == 0
