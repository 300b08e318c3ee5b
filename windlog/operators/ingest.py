"""From raw topic records to parsed log events.

A record is one (partition, offset). A re-landed slice may repeat records as
exact copies, so batch readers keep one row per key. Identical payloads at
different offsets are distinct events and are never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlog import config
from windlog.functions import json as J
from windlog.functions.time import event_time
from windlog.schemas import LOG_FIELD_NAMES, RECORD_KEY
from windlog.session import new_run_dir

RECORD_META = ["partition", "offset", "broker_ts"]
PARSED_COLUMNS = RECORD_META + LOG_FIELD_NAMES + ["event_time"]


def one_per_record(df: DataFrame) -> DataFrame:
    """Keep one row per (partition, offset).

    Rows sharing a key are exact copies, so every column derived from the
    record is equal among them and a plain DISTINCT keeps one per key. It
    plans as a hash aggregate with a map-side partial step, where keeping the
    first row per key would need a sort-based aggregate for text columns.
    The frame must carry the key columns. Call it on the narrowest projection
    the caller needs, so the shuffle moves only those columns.

    Batch only; streams drop re-deliveries in :mod:`windlog.streaming.dedupe`.
    """
    missing = [c for c in RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"one_per_record needs the record key; missing {missing}")
    return df.distinct()


# Most repeated keys broadcast when dropping copies of whole records; beyond it, a plain DISTINCT.
MAX_BROADCAST_REPEATS = 1_000_000


def _repeated_keys(records: DataFrame, max_keys: int):
    """Keys that occur more than once, written to a folder of this run, and their count (capped at max_keys + 1).

    Only the key columns are scanned and shuffled. They are not cached: a cached frame would be reused by a later
    job over the same path, after the topic has grown.
    """
    keys = (records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).select(*RECORD_KEY))
    path = new_run_dir(records.sparkSession, "repeated-keys")
    keys.write.parquet(path)
    repeats = records.sparkSession.read.schema(keys.schema).parquet(path)
    return repeats, repeats.limit(max_keys + 1).count()


def drop_repeats(records: DataFrame, repeats: DataFrame) -> DataFrame:
    """One row per record, given the few keys that occur more than once; all other rows pass where they lie."""
    keys = F.broadcast(repeats)
    unique = records.join(keys, RECORD_KEY, "left_anti")
    repeated = records.join(keys, RECORD_KEY, "left_semi").distinct()
    return unique.unionByName(repeated)


def distinct_records(records: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_REPEATS) -> DataFrame:
    """Raw records, one row per (partition, offset), without shuffling whole payloads.

    Only keys are shuffled to find those that occur more than once. Records
    with a unique key then pass where they lie; only the repeated ones are
    de-duplicated. The repeated-key set is broadcast when a bounded count
    shows it small; with no repeats
    the records are returned as they are, and with too many a plain DISTINCT
    is used.
    """
    repeats, n = _repeated_keys(records, max_broadcast_keys)
    if n == 0 or n > max_broadcast_keys:
        return records if n == 0 else records.distinct()
    return drop_repeats(records, repeats)


def parsed_narrow(records: DataFrame, *columns: str, max_broadcast_keys: int = MAX_BROADCAST_REPEATS) -> DataFrame:
    """Parsed records, one per (partition, offset), carrying the key and ``columns`` only.

    Copies are dropped on the raw records by key (see :func:`distinct_records`);
    when there are too many repeated keys to broadcast, the narrow parsed
    projection is de-duplicated instead, so payloads are never shuffled.
    """
    repeats, n = _repeated_keys(records, max_broadcast_keys)
    if n > max_broadcast_keys:
        return one_per_record(parse_logs(records, dedupe=False).select(*RECORD_KEY, *columns))
    if n == 0:
        base = records
    else:
        base = drop_repeats(records, repeats)
    return parse_logs(base, dedupe=False).select(*RECORD_KEY, *columns)


def decode_payload(records: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Binary value as UTF-8 text (``json_str``), keeping position and arrival time."""
    out = records.select(*RECORD_META, J.decode_text(F.col("value")).alias("json_str"))
    return one_per_record(out) if dedupe else out


def parse_logs(records: DataFrame, *, dedupe: bool = True, keep_json: bool = False) -> DataFrame:
    """Apply the fixed six-field schema to each record's payload and derive event time.

    A NULL or non-object payload gives six NULL fields; a field of the wrong
    JSON type, or an integer beyond 32 bits, is NULL on its own. Text is kept
    exactly. ``event_time`` is the ISO-8601 timestamp, NULL for any other text.
    """
    decoded = records.select(*RECORD_META, J.decode_text(F.col("value")).alias("json_str"))
    pairs = decoded.select("*", J.parse_pair(F.col("json_str")).alias("_pair"))
    with_members = pairs.select(*RECORD_META, "json_str", J.log_members(F.col("_pair")).alias("_members"))
    kept = ["json_str", F.col("_members").isNotNull().alias("_is_object")] if keep_json else []
    fields = with_members.select(*RECORD_META, *kept, *J.member_fields(F.col("_members")))
    parsed = fields.withColumn("event_time", J.once(event_time(F.col("timestamp"))))
    return one_per_record(parsed) if dedupe else parsed


def quarantine_bad_records(records: DataFrame, *, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split records into (good, bad): bad ones have no event time, with a reason.

    reason: 'no_value' for a NULL payload, 'not_object' when the payload is not
    a JSON object, else 'bad_timestamp'. Good rows are the parsed records with
    an event time, unchanged.
    """
    parsed = parse_logs(records, dedupe=dedupe, keep_json=True)
    reason = (F.when(F.col("json_str").isNull(), F.lit("no_value"))
              .when(~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit("not_object"))
              .otherwise(F.lit("bad_timestamp")))
    bad = (parsed.filter(F.col("event_time").isNull())
           .select(*RECORD_META, "json_str", reason.alias("reason")))
    good = parsed.filter(F.col("event_time").isNotNull()).select(*PARSED_COLUMNS)
    return good, bad


def filter_level(parsed: DataFrame, level: str = config.ERROR_LEVEL) -> DataFrame:
    """Rows whose level equals ``level`` exactly: case-sensitive, untrimmed, NULL excluded."""
    return parsed.filter(F.col("level") == F.lit(level))


def may_have_level(records: DataFrame, level: str = config.ERROR_LEVEL) -> DataFrame:
    """Raw records whose payload can hold ``level``; the others needn't be parsed to find events of that level.

    JSON text spells a string out unless it has escapes, which begin with a backslash.
    """
    text = J.decode_text(F.col("value"))
    return records.filter(text.contains(level) | text.contains("\\"))
