"""Streaming jobs equal their batch counterparts, across a stop and a restart, with replayed
changes arriving in later batches."""

import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from possum import schemas
from possum.operators import changes as ops
from possum.operators.relational import product_buyers_view
from possum.plans import jobs
from possum.sources.feeds import read_change_feed
from possum.sources.versions import TableStore
from possum.streaming import price_history

NOW = {"availableNow": True}


def _deliver(spark, rows, schema, folder):
    for part in rows:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, folder, schema, start):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    query = start(stream)
    query.awaitTermination(600)
    assert query.exception() is None
    query.stop()


def test_price_stream_survives_restart_and_replays(spark, scratch):
    ts = dt.datetime(2025, 1, 1)
    d = Decimal
    saves = [(1, ts, 1, d("1.00"), d("2.00")), (2, ts, 1, d("2.00"), d("2.00")),
             (3, ts, 2, None, d("5.00")), (4, ts, 2, d("5.00"), None), (5, ts, 1, d("2.00"), d("3.00")),
             (6, ts, 2, None, None), (0, ts, 3, d("7.00"), d("8.00"))]
    # The last batch brings a save numbered below every earlier one.
    batches = [[saves[0], saves[1]], [saves[2], saves[0]], [saves[3]], [saves[4], saves[2]], [saves[5]],
               [saves[6]]]
    store = TableStore(spark, f"{scratch}/store")
    feed = f"{scratch}/feed"

    def start(s):
        return price_history.start_price_history_stream(s, store, f"{scratch}/ckpt", NOW)

    _deliver(spark, batches[:2], schemas.PRICE_UPDATES, feed)
    _run(spark, feed, schemas.PRICE_UPDATES, start)
    _deliver(spark, batches[2:], schemas.PRICE_UPDATES, feed)
    _run(spark, feed, schemas.PRICE_UPDATES, start)
    got = sorted(tuple(r) for r in price_history.read_price_history(store).collect())
    want = sorted(tuple(r) for r in ops.capture_price_history(
        spark.createDataFrame(saves, schemas.PRICE_UPDATES)).collect())
    assert got == want and len(got) == 5


def _feed_in_chunks(spark, sf_small, folder, chunks, reverse=False):
    feed = read_change_feed(spark, sf_small, "line_changes").collect()
    size = (len(feed) + chunks - 1) // chunks
    parts = [feed[i:i + size] for i in range(0, len(feed), size)]
    # Replay a few changes of the first part once more in the last one.
    parts[-1] = parts[-1] + parts[0][:5]
    if reverse:
        # Later change numbers arrive first.
        parts = parts[::-1]
    return parts, feed
