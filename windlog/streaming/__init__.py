"""Structured Streaming jobs over the raw log topic.

Every job takes a streaming frame of raw records (partition, offset,
broker_ts, value) as the Kafka source or a landing folder delivers it, and
writes through ``foreachBatch`` or a file sink with a checkpoint per query.
"""

from contextlib import contextmanager


@contextmanager
def state_partitions(spark, n):
    """Start queries inside this block with ``n`` shuffle (state) partitions.

    A streaming query fixes its state partitioning in its checkpoint at the
    first start; the session setting is restored after the block.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)
