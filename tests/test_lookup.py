import json

import pytest

from pinglake import jobs
from pinglake.operators import last_location as ll
from pinglake.operators import validate
from pinglake.operators.last_location import LAST_LOCATION_PER_ORDER_SQL, LOOKUP_LAST_LOCATIONS_SQL
from pinglake.operators.validate import PARSE_ORDER_ID_SQL, VALIDATE_LOOKUPS_SQL
from tests.fixtures import edge_log
from tests.oracle import plan_text, assert_same, duck


def _lookups(spark, keys):
    return spark.createDataFrame([(i, None, k) for i, k in enumerate(keys)],
                                 "request_id bigint, requested_at timestamp_ntz, key string")


def test_late_ping_wins(spark):
    rows = ll.last_location(edge_log(spark), 43).collect()
    assert [r.ingest_seq for r in rows] == [5]
    assert ll.last_location(edge_log(spark), 999).count() == 0


def test_last_location_per_order_edge(spark):
    got = sorted(r.ingest_seq for r in ll.last_location_per_order(edge_log(spark)).collect())
    assert got == [5, 7, 8, 10]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_last_location_per_order_matches_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    assert_same(jobs.last_location_per_order(spark, d), duck(d), LAST_LOCATION_PER_ORDER_SQL)


def test_key_rules(spark):
    # Keys as typed in request paths, made up for the test.
    keys = ["43", " 43\t", "\t43\n", "+43", "-43", "0043", "43.0", "４３", "abc", "43abc", "", None,
            "9223372036854775807", "9223372036854775808", "43;43"]
    got = [r.order_id for r in validate.parse_order_id(_lookups(spark, keys)).orderBy("request_id").collect()]
    assert got == [43, 43, 43, 43, -43, 43, None, None, None, None, None, None, 9223372036854775807, None, None]


def test_lookup_answers_edge(spark):
    lookups = _lookups(spark, ["43", "43", "999", "", "abc"])
    rows = ll.lookup_last_locations(lookups, edge_log(spark)).orderBy("request_id").collect()
    assert [(r.code, r.ingest_seq) for r in rows] == [(200, 5), (200, 5), (200, None), (422, None), (422, None)]
    replies = [json.loads(r.response) for r in ll.lookup_response(
        ll.lookup_last_locations(lookups, edge_log(spark))).orderBy("request_id").collect()]
    assert replies[0]["data"][0]["ingest_seq"] == 5
    assert replies[0]["data"][0]["timestamp"] == "2024-01-01 23:59:50"
    assert replies[2] == {"data": []}
    assert replies[3] == {"status": "ERROR", "message": "Missing required parameter : order_id "}


def test_lookup_timestamp_keeps_nonzero_micros(spark):
    lookups = _lookups(spark, ["86"])
    reply = json.loads(ll.lookup_response(ll.lookup_last_locations(lookups, edge_log(spark))).first().response)
    assert reply["data"][0]["timestamp"] == "2024-01-02 00:00:00.001000"
    assert set(reply["data"][0]) == {"ingest_seq", "order_id", "deliverer_id", "delivery_state", "timestamp",
                                     "latitude", "longitude"}


def test_single_lookup(spark):
    assert json.loads(ll.single_lookup(spark, edge_log(spark), "43").first().response)["data"][0]["ingest_seq"] == 5
    row = ll.single_lookup(spark, edge_log(spark), "4x").first()
    assert row.code == 422


def test_single_lookup_pushes_key_into_scan(spark, sf001):
    df = ll.last_location(jobs._ping_log(spark, sf001), 9900000043)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,9900000043)]" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_lookups_match_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    con = duck(d)
    assert_same(jobs.lookup_last_locations(spark, d), con, LOOKUP_LAST_LOCATIONS_SQL)
    assert_same(jobs.parse_order_id(spark, d), con, PARSE_ORDER_ID_SQL)
    assert_same(jobs.validate_lookups(spark, d), con, VALIDATE_LOOKUPS_SQL)


def test_lookup_response_agrees_with_answers(spark, sf001):
    answers = {r.request_id: r for r in jobs.lookup_last_locations(spark, sf001).collect()}
    for r in jobs.lookup_response(spark, sf001).collect():
        a = answers[r.request_id]
        reply = json.loads(r.response)
        assert r.code == a.code
        if a.code == 422:
            assert reply["status"] == "ERROR"
        elif a.ingest_seq is None:
            assert reply == {"data": []}
        else:
            assert reply["data"][0]["ingest_seq"] == a.ingest_seq and reply["data"][0]["order_id"] == a.order_id


def test_lookups_without_broadcast_match_sql(spark, odd):
    answers = ll.lookup_last_locations(jobs._lookups(spark, odd), jobs._ping_log(spark, odd), max_broadcast_rows=0)
    assert "BroadcastExchange" not in plan_text(answers)
    assert_same(answers, duck(odd), LOOKUP_LAST_LOCATIONS_SQL)


def test_few_lookups_push_keys_into_the_scan(spark, odd):
    pings = jobs._ping_log(spark, odd)
    few = _lookups(spark, ["43", "9900000043", " 10000000001", "abc"])
    plan = plan_text(ll.lookup_last_locations(few, pings))
    assert "PushedFilters: [In(order_id" in plan or "In(order_id," in plan
    many = jobs._lookups(spark, odd)
    for answers in (ll.lookup_last_locations(many, pings), ll.lookup_last_locations(many, pings, max_broadcast_rows=5),
                    ll.lookup_last_locations(many, pings, max_broadcast_rows=0)):
        assert_same(answers, duck(odd), LOOKUP_LAST_LOCATIONS_SQL)
