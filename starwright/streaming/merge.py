"""Micro-batch merge of the arriving feed into the published warehouse.

Every micro-batch runs the incremental load: new dimension members are
upserted, new fact rows appended, and the batch's lines, rows and ledger
entries are committed together. A batch replayed after a restart finds its
lines in the ledger and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starwright.plans.incremental import incremental_warehouse_load


def start_warehouse_merge(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def merge(batch: DataFrame, _batch_id: int) -> None:
        if not batch.isEmpty():
            incremental_warehouse_load(batch.sparkSession, batch, root)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
