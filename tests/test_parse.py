"""Parsing of raw records: strict field types, event time, malformed input, copies."""

from pyspark.sql import functions as F

from tests.builders import event, records
from windlog.operators import incidents, ingest, windows


def _malformed_cases():
    # Made-up payloads covering the malformed shapes a live topic delivers.
    return [
        '{"timestamp":"2024-01-01T00:00:07","service":"a","level":"ERROR","message":"m",'
        '"response_time_ms":5,"status_code":500}',
        "not json",
        '{"timestamp":"2024-01-01T00:00:07","level":"ERROR"}',
        '{"timestamp":"junk","service":"a","level":"ERROR"}',
        '{"timestamp":"2024-01-01T00:00:07","service":"a","level":"ERROR","response_time_ms":"slow"}',
        '{"timestamp":"2024-01-01T00:00:07","service":"a","level":"error","extra":1}',
        '{"timestamp":"2024-01-01T02:00:05+02:00","service":"a","level":"INFO"}',
        "{}",
        "",
        None,
        '{"timestamp":"2024-01-01T00:00:07","service":"a","level":"INFO","response_time_ms":3000000000}',
        '{"Timestamp":"2024-01-01T00:00:07","service":"a","level":"INFO"}',
    ]


def test_malformed_rows_parse_field_by_field(spark):
    parsed = ingest.parse_logs(records(spark, _malformed_cases())).orderBy("offset").collect()
    assert parsed[0].response_time_ms == 5 and parsed[0].status_code == 500
    assert all(getattr(parsed[1], c) is None for c in ("timestamp", "service", "level"))
    assert parsed[2].service is None and parsed[2].event_time is not None
    assert parsed[3].event_time is None and parsed[3].service == "a"
    assert parsed[4].response_time_ms is None and parsed[4].level == "ERROR"
    assert parsed[5].level == "error"
    assert parsed[6].event_time.hour == 0 and parsed[6].event_time.second == 5
    assert parsed[10].response_time_ms is None and parsed[10].service == "a"
    assert parsed[11].timestamp is None and parsed[11].event_time is None


def test_malformed_rows_in_counts(spark):
    recs = records(spark, _malformed_cases())
    req = {r.service: r.request_count for r in windows.batch_window_counts(recs, count_col="request_count").collect()}
    err = {r.service: r.error_count for r in
           windows.batch_window_counts(recs, count_col="error_count", level="ERROR").collect()}
    assert req == {"a": 5, None: 1}
    assert err == {"a": 2, None: 1}


def test_wrong_json_types_are_null(spark):
    # Made-up payloads: numbers where text is expected and the reverse.
    vals = ['{"timestamp":"2024-01-01T00:00:01","service":123,"level":true,"message":{"x":1},'
            '"response_time_ms":12.0,"status_code":"402"}',
            '[{"timestamp":"2024-01-01T00:00:01","service":"a"}]',
            '{"timestamp":"2024-01-01T00:00:01","service":"a","lev']
    rows = ingest.parse_logs(records(spark, vals)).orderBy("offset").collect()
    r = rows[0]
    assert (r.service, r.level, r.message, r.response_time_ms, r.status_code) == (None,) * 5
    assert r.event_time is not None
    assert all(x.timestamp is None and x.service is None for x in rows[1:])


def test_event_time_formats(spark):
    texts = ["2026-03-02T10:00:07", "2026-03-02T10:00:07Z", "2026-03-02T10:00:07+02:00",
             "2026-03-02T10:00:07.123", "2026-03-02", "2026-03-02 10:00:07", "03/02/2026 10:00:07",
             "2026-02-30T10:00:00", " 2026-03-02T10:00:07"]
    vals = ['{"timestamp":"%s"}' % t for t in texts]
    got = [r.event_time for r in ingest.parse_logs(records(spark, vals)).orderBy("offset").collect()]
    assert [g is not None for g in got] == [True, True, True, True, False, False, False, False, False]
    assert got[2].hour == 8


def test_copies_count_once_and_equal_values_twice(spark):
    e = event(1, level="ERROR")
    recs = records(spark, [e, e])  # two offsets: two events
    copy = records(spark, [e])     # offset 0 again: a copy of the first record
    both = recs.unionByName(copy)
    assert ingest.parse_logs(both).count() == 2
    n = windows.batch_window_counts(both, count_col="c", level="ERROR").first().c
    assert n == 2


def test_quarantine_reasons(spark):
    vals = [None, "", "[1]", '{"timestamp":"x"}', '{"service":"a"}', event(3)]
    good, bad = ingest.quarantine_bad_records(records(spark, vals))
    reasons = [r.reason for r in bad.orderBy("offset").collect()]
    assert reasons == ["no_value", "not_object", "not_object", "bad_timestamp", "bad_timestamp"]
    assert good.count() == 1


def test_decode_keeps_text_exactly(spark):
    vals = ["  {\"a\": 1}", "", None, "ünïcode"]
    out = ingest.decode_payload(records(spark, vals)).orderBy("offset").collect()
    assert [r.json_str for r in out] == vals


def test_filter_level_is_exact(spark):
    vals = [event(1, level="ERROR"), event(2, level="error"), event(3, level=" ERROR"), '{"level":null}']
    out = ingest.filter_level(ingest.parse_logs(records(spark, vals))).collect()
    assert len(out) == 1 and out[0].offset == 0


def test_payloads_that_may_have_a_level(spark):
    """A level written with an escape is found too; a payload without the word is passed over unparsed."""
    values = [event(0, level="ERROR"), event(1), event(2, level="ERROR").replace("ERROR", "\\u0045RROR"), None]
    kept = ingest.may_have_level(records(spark, values))
    assert sorted(r.offset for r in kept.collect()) == [0, 2]
    assert ingest.filter_level(ingest.parse_logs(kept, dedupe=False)).count() == 2


def test_window_text_format(spark):
    recs = records(spark, [event(7, level="ERROR", service="auth-service")])
    c = windows.as_documents(windows.batch_window_counts(recs, count_col="error_count", level="ERROR"),
                             "error_count").first()
    assert (c.window_start, c.window_end) == ("2024-01-01T00:00:00.000Z", "2024-01-01T00:00:10.000Z")


def test_combined_counts_laws(spark, sf001):
    from windlog.plans import logs
    comb = logs.combined_window_counts(spark, sf001)
    assert comb.filter((F.col("error_count") < 0) | (F.col("error_count") > F.col("request_count"))).count() == 0
    assert comb.filter("error_count > 0").count() == logs.error_counts(spark, sf001).count()


def test_distinct_records_all_paths(spark):
    vals = [event(i) for i in range(6)]
    recs = records(spark, vals)
    assert ingest.distinct_records(recs).count() == 6
    with_copies = recs.unionByName(recs.filter("offset < 2")).unionByName(recs.filter("offset = 0"))
    for limit in (1_000_000, 0):
        out = ingest.distinct_records(with_copies, max_broadcast_keys=limit)
        assert sorted(r.offset for r in out.collect()) == list(range(6))


def test_each_payload_is_parsed_once(spark):
    """Also when a parsed field is filtered on, which must not bring the parsing into the filter."""
    rows = records(spark, ["{}"])
    plan = ingest.parse_logs(rows, dedupe=False).filter("level = 'ERROR'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1


def test_incidents_read_payloads_once(spark):
    """Runs and messages are found among counts, not by parsing the records again for each."""
    found = incidents.error_incidents(records(spark, [event(i, level="ERROR", message="m") for i in range(12)]))
    assert "parseJson(" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.errors, r.requests, r.severity, r.top_message) for r in found.collect()] == [(12, 12, "warning", "m")]


def test_event_time_is_derived_once(spark):
    """A test of the event time, and its use in a window, don't derive it again from the timestamp."""
    parsed = ingest.parse_logs(records(spark, [event(1)]), dedupe=False).filter("event_time IS NOT NULL")
    counts = parsed.groupBy(F.window("event_time", "10 seconds"), "service").count()
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    assert counts.collect()[0]["count"] == 1
