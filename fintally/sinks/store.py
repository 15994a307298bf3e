"""Table storage on plain Parquet with atomic replacement.

Plain Parquet has no transactions, and overwriting a folder deletes it before the
new files land, so a reader could see a missing or half-written table. A
snapshot table is therefore a folder of immutable versions::

    {root}/v-{epoch millis}-{random}/part-*.parquet  (+ _SUCCESS)

A write creates a new version; Spark's commit protocol writes ``_SUCCESS``
only after every task committed, and readers pick the newest version that has
it. Replacing a table is thus atomic for readers, and a job may read the
current version of a table while it writes the next one.

Changes that belong together (several tables of one load, or many partitions of one
table) are written first and then made current by one small commit file::

    {root}/_commits/{number}.json      names and the folders that hold them

A load that stops before its commit changes nothing, and running it again completes
it. The library never deletes earlier versions, since a running job may still read
them; ``superseded_versions`` lists those that are old enough to be removed.

Files are listed through the Hadoop file-system API of the session, so the
same code works for local folders, HDFS and object stores.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v-"
_COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of a snapshot table, oldest first."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return [f"{root.rstrip('/')}/{n}" for n in sorted(names)]


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def has_tag(spark: SparkSession, root: str, tag: str) -> bool:
    """Whether a committed version written with ``tag`` exists (used to make batch writes idempotent)."""
    return any(v.endswith(f"-{tag}") for v in committed_versions(spark, root))


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None,
                   tag: str | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``root``; returns its folder."""
    suffix = tag or uuid.uuid4().hex[:8]
    stamp = int(time.time() * 1000)
    last = current_version(df.sparkSession, root)
    if last is not None:
        stamp = max(stamp, int(last.rsplit("/", 1)[1][len(_PREFIX):].split("-")[0]) + 1)
    version = f"{root.rstrip('/')}/{_PREFIX}{stamp:015d}-{suffix}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def read_snapshot(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The current version of the table at ``root``; an empty table of ``schema`` when none."""
    version = current_version(spark, root)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version)


def superseded_versions(spark: SparkSession, root: str, before_millis: int) -> list[str]:
    """Version folders of the table at ``root`` that were replaced before a moment (epoch millis), oldest first.

    Jobs that started to read after it use a newer version, so the folders can be
    removed once no older job runs.
    """
    versions = committed_versions(spark, root)

    def written(version: str) -> int:
        return int(version.rsplit("/", 1)[1][len(_PREFIX):].split("-")[0])

    return [old for old, new in zip(versions, versions[1:]) if written(new) < before_millis]


def _commit_files(spark: SparkSession, root: str) -> list[str]:
    fs, hpath, _ = _fs(spark, f"{root.rstrip('/')}/{_COMMITS}")
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(name for name in names if name.endswith(".json") and not name.startswith("."))


def read_commit(spark: SparkSession, root: str) -> dict[str, str]:
    """What the latest commit under ``root`` made current: names and the folders that hold them."""
    files = _commit_files(spark, root)
    if not files:
        return {}
    fs, hpath, jvm = _fs(spark, f"{root.rstrip('/')}/{_COMMITS}/{files[-1]}")
    stream = fs.open(hpath)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_commit(spark: SparkSession, root: str, entries: dict[str, str]) -> None:
    """Make ``entries`` current at once: the file is written under another name and then renamed."""
    files = _commit_files(spark, root)
    number = int(files[-1].split(".")[0]) + 1 if files else 1
    folder = f"{root.rstrip('/')}/{_COMMITS}"
    fs, target, jvm = _fs(spark, f"{folder}/{number:012d}.json")
    draft = jvm.org.apache.hadoop.fs.Path(f"{folder}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(entries, sort_keys=True).encode()))
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another job committed to {root} at the same time")


def write_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Replace several tables under ``root``, current together once all are written; others stay."""
    versions = {name: write_snapshot(df, f"{root}/{name}")[len(root):].lstrip("/") for name, df in tables.items()}
    write_commit(spark, root, read_commit(spark, root) | versions)


def read_committed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as of the latest commit under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{read_commit(spark, root)[name]}")
