import json

import pytest

from pinglake import jobs
from pinglake.operators import validate
from pinglake.functions.json import unwrap_body
from pyspark.sql import functions as F

PAD = " \t\r\n"


class _Repeated(Exception):
    pass


def _no_nan(name):
    raise ValueError(name)


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated()
    return dict(pairs)


_decoder = json.JSONDecoder(parse_constant=_no_nan, object_pairs_hook=_pairs)


def expected_code(body):
    """The verdict rules, written independently with Python's JSON parser.
    None means either answer is allowed (an object with a repeated key)."""
    if body is None:
        return 400
    try:
        value, _ = _decoder.raw_decode(body.strip(PAD))
        if isinstance(value, str):
            value, _ = _decoder.raw_decode(value.strip(PAD))
    except _Repeated:
        return None
    except ValueError:
        return 400
    if not isinstance(value, dict):
        return 400
    return 200 if "order_id" in value else 422


# Request bodies made up for the test, covering each verdict rule.
BODIES = [
    ('"{\\"order_id\\": 43}"', 200),
    ('"{\\"order_id\\": null}"', 200),
    ('"{}"', 422),
    ('"{\\"ORDER_ID\\": 43}"', 422),
    ('"{\\"a\\": {\\"order_id\\": 43}}"', 422),
    ('{"order_id":', 400),
    ("{'order_id': 43}", 400),
    ('{"order_id": 43}', 200),
    ('"hello"', 400),
    ('"[1]"', 400),
    ('{"order_id": 43} x', 200),
    ('"{\\"order_id\\": 43, \\"latitude\\": NaN}"', 400),
    ('{"order_id": 43, "latitude": NaN}', 400),
    ("  \n {\"order_id\": 1, \"note\": \"café\"}\n", 200),
    ("", 400),
    (None, 400),
    ("null", 400),
    ("43", 400),
]


def _requests(spark, bodies):
    return spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                                 "request_id bigint, received_at timestamp_ntz, body string")


def test_fixture_bodies(spark):
    df = _requests(spark, [b for b, _ in BODIES])
    got = {r.request_id: r for r in validate.validate_requests(df).collect()}
    for i, (body, code) in enumerate(BODIES):
        r = got[i]
        assert r.code == code, body
        assert r.status == ("OK" if code == 200 else "ERROR")
        assert r.message == {200: None, 400: "Invalid JSON", 422: "order_id not found."}[code]
        assert (r.payload is None) == (code != 200)
        if code == 200:
            assert "order_id" in json.loads(r.payload)


def test_trailing_text_payload_is_the_object(spark):
    r = validate.validate_requests(_requests(spark, ['{"order_id": 43} x'])).first()
    assert json.loads(r.payload) == {"order_id": 43}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_verdicts_match_independent_rules(spark, request, tables):
    d = request.getfixturevalue(tables)
    reqs = jobs._requests(spark, d)
    bodies = {r.request_id: r.body for r in reqs.collect()}
    verdicts = validate.validate_requests(reqs).collect()
    assert len(verdicts) == len(bodies)
    for v in verdicts:
        want = expected_code(bodies[v.request_id])
        if want is not None:
            assert v.code == want, (v.request_id, bodies[v.request_id])
        if v.code == 200:
            value, _ = json.JSONDecoder().raw_decode(bodies[v.request_id].strip(PAD))
            if isinstance(value, str):
                value, _ = json.JSONDecoder().raw_decode(value.strip(PAD))
            assert json.loads(v.payload) == value


def test_is_valid_and_has_key_agree_with_verdicts(spark, sf001):
    verdicts = {r.request_id: r.code for r in jobs.validate_requests(spark, sf001).collect()}
    valid = {r.request_id: r.valid for r in jobs.is_valid_json(spark, sf001).collect()}
    has_key = {r.request_id: r.has_key for r in jobs.has_required_key(spark, sf001).collect()}
    assert valid == {k: c != 400 for k, c in verdicts.items()}
    assert has_key == {k: c == 200 for k, c in verdicts.items() if c != 400}


def test_unwrap_body(spark):
    # Bodies made up for the test.
    bodies = ['"{\\"a\\": 1}"', '  {"a": 1}  ', '"plain"', "[1]", "3", "true", "null", "", None, "{bad"]
    got = [r.inner for r in _requests(spark, bodies).select(unwrap_body(F.col("body")).alias("inner"))
           .collect()]
    assert got == ['{"a": 1}', '{"a": 1}', "plain", None, None, None, None, None, None, None]


def test_published_messages_are_the_accepted_payloads(spark, sf001):
    verdicts = {r.request_id: r for r in jobs.validate_requests(spark, sf001).collect()}
    msgs = jobs.publish_messages_job(spark, sf001).collect()
    assert sorted(m.request_id for m in msgs) == sorted(k for k, v in verdicts.items() if v.code == 200)
    for m in msgs:
        payload = json.loads(verdicts[m.request_id].payload)
        assert json.loads(m.value) == payload
        oid = payload.get("order_id")
        want = None
        try:
            f = float(oid)
            if f == int(f) and not isinstance(oid, bool):
                want = str(int(f))
        except (TypeError, ValueError, OverflowError):
            pass
        assert m.key == want, (m.key, oid)


def test_ingest_writes_verdicts_and_messages(spark, sf0001, workdir, monkeypatch):
    monkeypatch.setattr(jobs, "fresh_dir", lambda *_: workdir)
    verdicts = jobs.ingest_requests(spark, sf0001).collect()
    assert sorted(verdicts) == sorted(jobs.validate_requests(spark, sf0001).collect())
    messages = spark.read.parquet(f"{workdir}/messages").collect()
    text = lambda value: value.decode() if isinstance(value, (bytes, bytearray)) else value
    assert sorted(text(m.value) for m in messages) == sorted(v.payload for v in verdicts if v.code == 200)
