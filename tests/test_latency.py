"""Latency profile against an exact brute-force summary."""

import numpy as np
from pyspark.sql import functions as F

from tests.builders import event, records
from windlog.operators.ingest import parse_logs
from windlog.plans.latency import latency_profile


def test_profile_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vals = []
    for i in range(3000):
        svc = "hot" if i % 3 else "cold"
        extra = {} if i % 50 == 0 else {"response_time_ms": int(rng.integers(-1, 5000))}
        vals.append(event(i % 7200, service=svc, **extra))
    vals.append("not json")
    recs = records(spark, vals)
    recs = recs.unionByName(recs.filter("offset < 100"))  # copies must not count twice
    parsed = parse_logs(recs)
    got = {(r.bucket_start.hour, r.service): r for r in latency_profile(parsed).collect()}
    pdf = parsed.filter("event_time is not null").select(
        F.hour("event_time").alias("h"), "service", "response_time_ms").toPandas()
    for (h, svc), g in pdf.groupby(["h", "service"]):
        r = got[(h, svc)]
        rt = g["response_time_ms"].dropna()
        assert r.events == len(g) and r.timed_events == len(rt)
        assert abs(r.mean_ms - rt.mean()) < 1e-6 and r.max_ms == rt.max()
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo, hi = np.quantile(rt, max(q - 0.01, 0)), np.quantile(rt, min(q + 0.01, 1))
            assert lo - 1 <= v <= hi + 1
