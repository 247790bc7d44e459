"""Keep the price log current as price saves stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from possum import schemas
from possum.operators.changes import capture_price_history
from possum.sources.versions import TableStore
from possum.streaming.batches import batch_version, previous_state


def price_history_batch(store: TableStore):
    """The ``foreachBatch`` function: append the batch's logged saves to PriceHistory."""

    def run(batch: DataFrame, batch_id: int) -> None:
        state = previous_state(store, batch_id)
        version = batch_version(batch_id)
        _, attempt = store.begin(version)
        parts = store.append("PriceHistory", capture_price_history(batch), version, attempt, state)
        store.commit(version, attempt, {"PriceHistory": parts})

    return run


def start_price_history_stream(updates: DataFrame, store: TableStore, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that appends logged price saves to the store's PriceHistory.

    ``updates`` is a streaming DataFrame of price saves; ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: every two minutes). A save whose change number was
    already seen, in this batch or any earlier one, is dropped by the stream's deduplication
    state, which lives in the checkpoint.
    """
    writer = (
        updates.dropDuplicates(["seq"])
        .writeStream.foreachBatch(price_history_batch(store))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"processingTime": "2 minutes"}))
    return writer.start()


def read_price_history(store: TableStore) -> DataFrame:
    """The price log as of the newest published batch."""
    return store.read("PriceHistory", schemas.PRICE_HISTORY)
