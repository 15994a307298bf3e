"""Partitioned tables of which single partitions are replaced, and the ledger built on them.

Every write adds new folders below the partitions it touches, and a commit file then
says which folder of each partition is current (see ``sinks.store``)::

    {root}/year=2020/book_bucket=3/table_version=.../part-*.parquet
    {root}/_commits/{number}.json

Readers open only current folders. So all partitions of a write change at once, a
write that stops half-way changes nothing and can simply be repeated, and a job may
read the partitions that it replaces. A commit has one entry for each partition.

The ledger is partitioned by ``year`` (of the entry date) and ``book_bucket`` (a hash
of the book id), so the number of folders stays fixed however many books there are;
choose ``buckets`` so that one year of one bucket is a few hundred megabytes (rows are
clustered by partition before writing, and a large partition is spread over several
tasks). Replacing a set of (book, year) groups touches only the partitions holding them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from fintally.sinks.store import _fs, read_commit, write_commit

PARTITIONS = ["year", "book_bucket"]
DEFAULT_BUCKETS = 16
VERSION = "table_version"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def columns_of(schema: str) -> list[str]:
    """Column names of a DDL schema string (commas inside type parameters ignored)."""
    names, depth, field = [], 0, ""
    for ch in schema + ",":
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(field.strip().split(" ")[0])
            field = ""
        else:
            field += ch
    return names


def with_partitions(df: DataFrame, buckets: int = DEFAULT_BUCKETS, year: str | None = None) -> DataFrame:
    """Add the partition columns; ``year`` defaults to the year of ``entry_date``."""
    y = F.col(year) if year else F.year("entry_date")
    return (df.withColumn("year", y.cast("int"))
            .withColumn("book_bucket", F.pmod(F.xxhash64("book_id"), F.lit(buckets)).cast("int")))


def _clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of a partition together, a large partition spread over several tasks and files."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def replace_partitions(spark: SparkSession, root: str, rows: DataFrame, partition_by: list[str],
                       emptied: DataFrame | None = None) -> None:
    """Make ``rows`` the full content of the partitions they occupy; other partitions stay untouched.

    Partitions listed in ``emptied`` (whole numbers or NULL) that get no rows lose theirs.
    """
    root, version = root.rstrip("/"), uuid.uuid4().hex
    (_clustered(rows, partition_by).withColumn(VERSION, F.lit(version))
     .write.mode("append").partitionBy(*partition_by, VERSION).parquet(root))
    current = read_commit(spark, root)
    if emptied is not None:
        for row in emptied.select(*partition_by).distinct().collect():  # one row for each partition
            place = "/".join(f"{c}={NO_VALUE if row[c] is None else row[c]}" for c in partition_by)
            current.pop(place, None)
    fs, pattern, _ = _fs(spark, f"{root}/{'*/' * len(partition_by)}{VERSION}={version}")
    for status in fs.globStatus(pattern) or []:
        folders = status.getPath().toString().split("/")[-len(partition_by) - 1:]
        current["/".join(folders[:-1])] = folders[-1]
    write_commit(spark, root, current)


def read_partitioned(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current rows of a partitioned table; no rows when it does not exist yet."""
    root = root.rstrip("/")
    folders = [f"{root}/{place}/{version}" for place, version in sorted(read_commit(spark, root).items())]
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(f"{schema}, {VERSION} string").option("basePath", root).parquet(*folders)
            .drop(VERSION))


def merge_by_key(spark: SparkSession, root: str, updates: DataFrame, keys: list[str],
                 partition_by: list[str], schema: str) -> None:
    """Upsert ``updates`` by ``keys`` into the table at ``root``, rewriting only touched partitions.

    Every key must always fall into the same partition. Applying the same
    updates twice gives the same table.
    """
    touched = updates.select(*partition_by).distinct()
    current = read_partitioned(spark, root, schema).join(touched, partition_by, "left_semi")
    cols = columns_of(schema)
    kept = current.join(updates.select(*keys), keys, "left_anti")
    replace_partitions(spark, root, kept.select(*cols).unionByName(updates.select(*cols)), partition_by)


def write_ledger(df: DataFrame, root: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Add the rows of ``df`` to a new ledger table at ``root``."""
    replace_partitions(df.sparkSession, root, with_partitions(df, buckets), PARTITIONS)


def read_ledger(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The ledger with its partition columns; ``schema`` lists the data columns."""
    return read_partitioned(spark, root, f"{schema}, year int, book_bucket int")


def replace_book_years(spark: SparkSession, root: str, batch: DataFrame, schema: str,
                       buckets: int = DEFAULT_BUCKETS, book_years: DataFrame | None = None) -> None:
    """Replace in the ledger every (book_id, year) of ``book_years``, by default those in ``batch``.

    ``batch`` carries the data columns of ``schema`` plus ``year``, the year the
    rows belong to. Rows of other book-years stay, and so do undated rows, except
    that a line of the batch takes the place of an undated line with its id. An empty
    batch touches nothing, and undated partitions are rewritten only where they change.
    """
    staged = with_partitions(batch, buckets, year="year").persist()
    try:
        groups = with_partitions((staged if book_years is None else book_years).select("book_id", "year"),
                                 buckets, year="year").distinct()
        if groups.isEmpty():
            return
        columns = [*columns_of(schema), *PARTITIONS]
        current, keys = read_ledger(spark, root, schema), staged.select("book_id", "entry_id")
        undated = current.filter(F.col("year").isNull())
        changed = (undated.join(keys, ["book_id", "entry_id"], "left_semi").select("book_bucket")
                   .unionByName(staged.filter(F.col("year").isNull()).select("book_bucket")).distinct())
        touched = (groups.filter(F.col("year").isNotNull()).select(*PARTITIONS)
                   .unionByName(changed.select(F.lit(None).cast("int").alias("year"), "book_bucket")).distinct())
        dated = (current.join(touched, PARTITIONS, "left_semi")
                 .join(groups.select("book_id", "year"), ["book_id", "year"], "left_anti"))
        kept = undated.join(changed, "book_bucket", "left_semi").join(keys, ["book_id", "entry_id"], "left_anti")
        merged = dated.select(*columns).unionByName(kept.select(*columns)).unionByName(staged.select(*columns))
        replace_partitions(spark, root, merged, PARTITIONS, emptied=touched)
    finally:
        staged.unpersist()
