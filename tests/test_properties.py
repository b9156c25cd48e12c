"""Property tests of the scalar rules against plain-Python statements of them."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pinglake.functions.numbers import order_key, whole_number
from pinglake.functions.time import parse_iso_timestamp
from tests.test_messages import iso

PAD = " \t\r\n"
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def py_order_key(key):
    if key is None:
        return None
    k = key.strip(PAD)
    if not re.fullmatch(r"[+-]?[0-9]+", k, flags=re.ASCII):
        return None
    v = int(k)
    return v if -2**63 <= v < 2**63 else None


keys = st.one_of(
    st.none(),
    st.from_regex(r"[ \t\r\n]{0,2}[+-]?[0-9]{1,22}[ \t\r\n]{0,2}", fullmatch=True),
    st.from_regex(r"[0-9]{1,5}\.[0-9]{1,2}", fullmatch=True),
    st.text(alphabet="0123456789+- \t\n.abc１２", max_size=8),
)


@SETTINGS
@given(st.lists(keys, min_size=50, max_size=200))
def test_order_key_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "k string")
    got = [r[0] for r in df.select(order_key(F.col("k"))).collect()]
    assert got == [py_order_key(v) for v in values]


def py_whole(text):
    from decimal import Decimal, InvalidOperation
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t, re.ASCII):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    v = int(d)
    return v if -2**63 <= v < 2**63 else None


numbers = st.one_of(
    st.integers(min_value=-2**63, max_value=2**63 - 1).map(str),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda i: f"{i}.0"),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e6, max_value=1e6).map(repr),
    st.sampled_from(["abc", "", "1e3", "4.3e1", "10000000001.0", "-0", "0.5", "true"]),
)


@SETTINGS
@given(st.lists(numbers, min_size=50, max_size=200))
def test_whole_number_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(whole_number(F.col("t"))).collect()]
    assert got == [py_whole(v) for v in values]


stamps = st.builds(
    lambda d, h, m, s, frac, sep, zone: (
        d.isoformat() + (f"{sep}{h:02d}:{m:02d}" + (f":{s:02d}" if s is not None else "")
                         + (f".{frac}" if frac and s is not None else "") if h is not None else "")
        + zone),
    st.dates(min_value=dt.date(1970, 1, 1), max_value=dt.date(2100, 12, 31)),
    st.one_of(st.none(), st.integers(0, 23)), st.integers(0, 59), st.one_of(st.none(), st.integers(0, 59)),
    st.one_of(st.none(), st.from_regex(r"[0-9]{1,9}", fullmatch=True)),
    st.sampled_from(["T", " "]),
    st.sampled_from(["", "Z", "+02:00", "-05:30", "+00:00"]),
)


@SETTINGS
@given(st.lists(st.one_of(stamps, st.text(max_size=12)), min_size=50, max_size=200))
def test_iso_timestamp_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("t"))).collect()]
    assert got == [iso(v) for v in values]


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**12, 10**12) | st.text(max_size=6)
    | st.floats(allow_nan=False, allow_infinity=False, width=32),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(
        st.sampled_from(["order_id", "ORDER_ID", "a", "state", "é"]), inner, max_size=3),
    max_leaves=6,
)


@st.composite
def bodies(draw):
    import json
    value = draw(json_values)
    text = json.dumps(value, ensure_ascii=draw(st.booleans()))
    if draw(st.booleans()):
        text = json.dumps(text)
    pad = draw(st.sampled_from(["", " ", "\n", "\t ", "\r\n"]))
    return pad + text + pad


@SETTINGS
@given(st.lists(bodies(), min_size=30, max_size=120))
def test_request_verdict_rule(spark, values):
    import json
    from pinglake.operators.validate import validate_requests
    from tests.test_requests import expected_code
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(values)],
                               "request_id bigint, received_at timestamp_ntz, body string")
    got = {r.request_id: r for r in validate_requests(df).collect()}
    for i, body in enumerate(values):
        want = expected_code(body)
        assert got[i].code == want, body
        if want == 200:
            value = json.loads(body)
            if isinstance(value, str):
                value = json.loads(value)
            assert json.loads(got[i].payload) == value


# Spark's JSON readers hold a number written with a fraction or exponent as a
# double, so beyond 2**53 its written digits are not kept; within that range a
# whole double is exact, and that is the range generated here.
field_values = st.one_of(
    st.none(), st.booleans(), st.integers(-10**15, 10**15),
    st.floats(min_value=-2.0**53, max_value=2.0**53, allow_infinity=False, width=64), st.just(float("nan")),
    st.integers(0, 10**12).map(str), st.integers(0, 10**6).map(lambda i: f"{i}.0"), st.text(max_size=5),
    st.lists(st.integers(), max_size=2),
)
stamps_or_junk = st.one_of(stamps, st.text(max_size=10), st.integers(0, 2 * 10**12), st.none())


@st.composite
def messages(draw):
    import json
    obj = {}
    for key in ("order_id", "deliverer_id", "delivery_state", "latitude", "longitude"):
        if draw(st.booleans()):
            obj[key] = draw(field_values)
    if draw(st.booleans()):
        obj["timestamp"] = draw(stamps_or_junk)
    return json.dumps(obj).encode("utf-8")
