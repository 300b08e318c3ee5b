"""Every record once, however often and however late it is delivered, with a few rows of state per topic partition.

The offsets received so far are kept as runs, one snapshot per micro-batch. A batch is compared with the snapshot
before it, so a replayed batch finds the same new records as the first time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from windlog import config
from windlog.operators.offsets import RUN_SCHEMA, block_runs, ledger, merge_runs, unseen
from windlog.sources.tables import spread_small_scan
from windlog.streaming.snapshots import SnapshotStore


def each_once(received: SnapshotStore, handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` callback that hands on only records never received before, then notes what was received.

    ``handle`` must store its result under the batch id: if the job fails before the offsets are noted, the batch
    comes again with the same records.
    """
    def callback(batch: DataFrame, batch_id: int) -> None:
        known = received.before(batch_id)
        known = batch.sparkSession.createDataFrame([], RUN_SCHEMA) if known is None else known
        batch = spread_small_scan(batch).persist()
        try:
            handle(unseen(batch, known), batch_id)
            received.write(merge_runs(known, block_runs(batch)).coalesce(1), batch_id)
        finally:
            batch.unpersist()
    return callback


def start_offset_ledger(records: DataFrame, received: SnapshotStore, checkpoint: str, trigger: dict | None = None):
    """Keep the ledger of received offsets; lost messages show as gaps between its runs."""
    return (records.select("partition", "offset", "broker_ts").writeStream.queryName("offset_ledger")
            .foreachBatch(each_once(received, lambda batch, batch_id: None)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": config.TRIGGER_INTERVAL})).start())


def current_ledger(received: SnapshotStore) -> DataFrame:
    """The ledger after the last micro-batch."""
    runs = received.latest()
    return ledger(received.spark.createDataFrame([], RUN_SCHEMA) if runs is None else runs)
