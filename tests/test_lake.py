"""The lake: JSON archive, external table registration, refresh and drop."""

import os

from tests.builders import event, records
from windlog.operators.ingest import parse_logs
from windlog.sources import lake


def test_archive_register_refresh_drop(spark, scratch):
    location = scratch + "/lake"
    vals = [event(1, level="ERROR"), "not json", None, event(2)]
    lake.archive_batch(parse_logs(records(spark, vals)), location)
    db, table = "windlog_test_db", "service_logs"
    name = lake.register_log_table(spark, location, db, table)
    assert spark.table(name).count() == 4
    assert spark.table(name).filter("service is null and level is null").count() == 2
    lake.register_log_table(spark, location, db, table)
    comments = {r.col_name: r.comment for r in spark.sql(f"DESCRIBE TABLE {name}").collect()}
    assert comments["status_code"]
    lake.archive_batch(parse_logs(records(spark, [event(3)], start_offset=10)), location)
    lake.refresh(spark, db, table)
    assert spark.table(name).count() == 5
    assert lake.run_sql(spark, f"SELECT count(*) AS n FROM {name} WHERE level = 'ERROR'").first().n == 1
    spark.sql(f"DROP TABLE {name}")
    assert any(f.endswith(".json") for f in os.listdir(location))
    assert lake.read_lake(spark, location).count() == 5


def test_publish_round_trip(spark, sf0001):
    from pyspark.sql import functions as F
    from windlog.functions import json as J
    from windlog.plans import lake as plan
    from windlog.plans import logs
    pub = plan.publish_logs(spark, sf0001)
    back = pub.select("partition", "offset", F.try_parse_json("value").alias("v")) \
        .select("partition", "offset", *J.log_fields(F.col("v")))
    orig = logs.parse_logs(spark, sf0001).filter("event_time is not null").select(back.columns)
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    assert pub.filter("key is not null").count() == 0


def test_kafka_options():
    from windlog.sources import topic
    src = topic.kafka_source_options("b:9092", min_partitions=48)
    assert src == {"kafka.bootstrap.servers": "b:9092", "subscribe": "service-logs", "startingOffsets": "latest",
                   "failOnDataLoss": "false", "minPartitions": "48"}
    assert topic.kafka_sink_options("b:9092")["kafka.acks"] == "all"


def test_registering_again_changes_nothing(spark, sf0001):
    from windlog.plans import lake as plan
    first = plan.register_log_table(spark, sf0001)
    rows, files = first.count(), sorted(first.inputFiles())
    table = plan.archive_place(spark, sf0001)[1]
    place = lake.table_location(spark, lake.DATABASE, table)
    again = plan.register_log_table(spark, sf0001)
    assert (again.count(), sorted(again.inputFiles()), lake.table_location(spark, lake.DATABASE, table)) == (rows, files, place)
    # A query only reads.
    totals = plan.log_table_sql(spark, sf0001).collect()
    assert sum(r.events for r in totals) == rows
    assert plan.log_table_sql(spark, sf0001, "SELECT count(*) AS n FROM {table}").first().n == rows
    assert sorted(spark.table(f"{lake.DATABASE}.{table}").inputFiles()) == files


def test_a_table_of_another_owner_is_left_alone(spark, scratch):
    import pytest
    lake.archive_batch(parse_logs(records(spark, [event(1)])), scratch + "/mine")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.DATABASE}")
    spark.sql(f"CREATE TABLE {lake.DATABASE}.theirs (x INT) USING json LOCATION '{scratch}/theirs'")
    with pytest.raises(ValueError, match="belongs to"):
        lake.register_log_table(spark, scratch + "/mine", table="theirs")
    assert lake.table_location(spark, lake.DATABASE, "theirs").endswith("/theirs")
    spark.sql(f"DROP TABLE {lake.DATABASE}.theirs")
