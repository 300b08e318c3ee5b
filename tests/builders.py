"""Small raw-record frames built inside tests (all values are made up for the tests)."""

import datetime as dt

from windlog.schemas import RAW_RECORD

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def records(spark, values, start_offset=0, partition=0, arrival=None):
    """Raw records from payload texts (or None); offsets rise from ``start_offset``."""
    rows = []
    for i, v in enumerate(values):
        payload = None if v is None else v.encode("utf-8")
        rows.append((partition, start_offset + i, arrival(i) if arrival else at(i), payload))
    return spark.createDataFrame(rows, RAW_RECORD)


def event(t_seconds, service="a", level="INFO", **extra):
    import json
    ts = at(t_seconds).strftime("%Y-%m-%dT%H:%M:%S")
    obj = {"timestamp": ts, "service": service, "level": level}
    obj.update(extra)
    return json.dumps(obj)
