"""Versioned publishing: readers see only complete versions, reruns resolve to the newest."""

import time

from possum.sources.versions import TableStore


def test_half_written_version_is_invisible(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert store.latest() is None
    first = store.publish({"T": spark.range(3)})
    # Data written without its manifest row, as after a failure mid-publish.
    version, attempt = store.begin()
    spark.range(10).write.parquet(store.path("T", version, attempt))
    assert store.latest()["version"] == first
    assert store.read("T").count() == 3


def test_rerun_of_a_version_resolves_to_its_newest_attempt(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.publish({"T": spark.range(1)}, version=7)
    time.sleep(0.01)
    store.publish({"T": spark.range(2)}, version=7)
    assert [v["version"] for v in store.versions()] == [7]
    assert store.read("T").count() == 2
    assert store.latest(before=7) is None


def test_append_only_table_keeps_earlier_parts(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    for n in (2, 3):
        state = store.latest()
        version, attempt = store.begin()
        parts = store.append("Log", spark.range(n), version, attempt, state)
        store.commit(version, attempt, {"Log": parts})
    assert store.read("Log").count() == 5
    assert store.read("Log", version=store.versions()[0]).count() == 2
