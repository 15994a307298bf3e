"""Storage: snapshot versions are atomic for readers; partition replacement is local."""

import pytest
from pyspark.sql import functions as F

from fintally.session import new_run_dir
from fintally.sinks import partitions
from fintally.sinks.partitions import columns_of, merge_by_key, read_partitioned
from fintally.sinks.store import (committed_versions, read_committed, read_snapshot, superseded_versions,
                                  write_snapshot, write_tables)


def test_failed_write_leaves_previous_version(spark):
    root = new_run_dir(spark, "test_snapshot") + "/t"
    write_snapshot(spark.range(5).withColumn("v", F.lit(1)), root)
    # A write whose tasks fail (an error made up for the test) must not become current.
    failing = spark.range(5).withColumn("v", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        write_snapshot(failing, root)
    assert sorted(r.v for r in read_snapshot(spark, root).collect()) == [1] * 5
    assert len(committed_versions(spark, root)) == 1
    write_snapshot(spark.range(3).withColumn("v", F.lit(2)), root)
    assert sorted(r.v for r in read_snapshot(spark, root).collect()) == [2] * 3


def test_merge_rewrites_only_touched_partitions(spark):
    root = new_run_dir(spark, "test_merge") + "/t"
    schema = "k bigint, v decimal(10,2), year int"
    base = spark.createDataFrame([(1, 1.0, 2020), (2, 2.0, 2021), (3, 3.0, 2021)],
                                 "k bigint, v double, year int").select("k", F.col("v").cast("decimal(10,2)"), "year")
    merge_by_key(spark, root, base, ["k"], ["year"], schema)
    before = {f for f in _files(spark, root) if "year=2020" in f}
    update = spark.createDataFrame([(2, 9.0, 2021), (4, 4.0, 2021)], "k bigint, v double, year int").select(
        "k", F.col("v").cast("decimal(10,2)"), "year")
    merge_by_key(spark, root, update, ["k"], ["year"], schema)
    merge_by_key(spark, root, update, ["k"], ["year"], schema)
    got = sorted((r.k, float(r.v), r.year) for r in read_partitioned(spark, root, schema).collect())
    assert got == [(1, 1.0, 2020), (2, 9.0, 2021), (3, 3.0, 2021), (4, 4.0, 2021)]
    assert {f for f in _files(spark, root) if "year=2020" in f} == before
    assert columns_of(schema) == ["k", "v", "year"]


def test_interrupted_replacement_changes_nothing_and_can_be_repeated(spark, monkeypatch):
    root, schema = new_run_dir(spark, "test_interrupted") + "/t", "k bigint, year int"
    rows = spark.createDataFrame([(1, 2020), (2, 2021), (3, None)], schema)
    partitions.replace_partitions(spark, root, rows, ["year"])
    update = spark.createDataFrame([(10, 2020), (30, None)], schema)

    def stop(*_):
        raise KeyboardInterrupt("stopped for the test before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(partitions, "write_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            partitions.replace_partitions(spark, root, update, ["year"])
    assert {tuple(r) for r in read_partitioned(spark, root, schema).collect()} == {(1, 2020), (2, 2021), (3, None)}
    partitions.replace_partitions(spark, root, update, ["year"], emptied=rows.filter("year = 2021"))
    assert {tuple(r) for r in read_partitioned(spark, root, schema).collect()} == {(10, 2020), (30, None)}


def test_tables_change_together(spark, monkeypatch):
    root = new_run_dir(spark, "test_together")
    write_tables(spark, root, {"a": spark.range(1), "b": spark.range(2)})
    # An error made up for the test, in the second of two tables.
    failing = spark.range(5).withColumn("v", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        write_tables(spark, root, {"a": spark.range(7), "b": failing})
    assert [read_committed(spark, root, name).count() for name in "ab"] == [1, 2]
    write_tables(spark, root, {"a": spark.range(7)})
    assert [read_committed(spark, root, name).count() for name in "ab"] == [7, 2]


def test_only_replaced_versions_are_listed_for_removal(spark):
    root = new_run_dir(spark, "test_versions") + "/t"
    written = [write_snapshot(spark.range(n), root) for n in range(3)]
    replaced = int(written[2].rsplit("/v-", 1)[1].split("-")[0])
    assert superseded_versions(spark, root, replaced + 1) == written[:2]
    assert superseded_versions(spark, root, replaced) == written[:1]
    assert superseded_versions(spark, root, 0) == []


def _files(spark, root):
    return {r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(root).select("path").collect()}
