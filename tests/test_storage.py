"""Versioned tables and partition manifests."""

from __future__ import annotations

from reefcast import storage


def test_replace_partitions_keeps_other_keys_and_compacts(spark, scratch):
    table = f"{scratch}/t"
    total = 2 * storage.MAX_LIVE_VERSIONS + 3
    for round_ in range(total):
        rows = spark.createDataFrame([(round_ % 40, f"r{round_}")], "branch_id bigint, v string")
        storage.replace_partitions(rows, table, "branch_id")
    got = {r["branch_id"]: r["v"] for r in storage.read_partitioned(spark, table, "branch_id").collect()}
    last = total - 1
    assert got == {b: f"r{max(i for i in range(last + 1) if i % 40 == b)}" for b in range(min(40, total))}
    manifest = storage.read_current(spark, f"{table}/{storage.MANIFEST}")
    assert manifest.select("version").distinct().count() <= 2 * storage.MAX_LIVE_VERSIONS


def test_emptied_keys_and_string_keys(spark, scratch):
    table = f"{scratch}/p"
    first = spark.createDataFrame([("a/x", 1, 10), ("b/y", 2, 20)], "path string, branch_id bigint, n int")
    storage.replace_partitions(first, table, "path", partition_by=("branch_id",))
    keys = spark.createDataFrame([("a/x",)], "path string")
    storage.replace_partitions(first.limit(0), table, "path", replaced=keys, partition_by=("branch_id",))
    got = [(r["path"], r["branch_id"], r["n"]) for r in storage.read_partitioned(spark, table, "path").collect()]
    assert got == [("b/y", 2, 20)]


def test_write_table_versions(spark, scratch):
    table = f"{scratch}/w"
    assert storage.read_current(spark, table) is None
    storage.write_table(spark.createDataFrame([(1,)], "a int"), table)
    storage.write_table(spark.createDataFrame([(2,)], "a int"), table)
    assert [r["a"] for r in storage.read_current(spark, table).collect()] == [2]
