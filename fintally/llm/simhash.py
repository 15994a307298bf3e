"""Near-duplicate texts by 64-bit SimHash, compared exactly in tiles.

A bit of a fingerprint is one if it is set in over half the hashes of the text's
shingles. Two fingerprints that differ in r bits also differ by at most r in the
sum, over the four quarters of their bits, of the differences in population count.
The distinct fingerprints are therefore dealt into tiles that are boxes in the
space of these four counts; a pair of tiles further apart than the radius is
skipped, and every other pair is compared in full with exclusive-or and bit counts
in a task of its own. A task returns no pairs but one link a fingerprint, to the
group that it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.common import read_table, store
from fintally.llm.near_duplicates import connected

SHINGLE_WORDS = 3
HASH_SEED = 42
RADIUS = 3
QUARTER_BITS = 16
# Tiles hold an equal part of all fingerprints, so that each is sent to a fixed number of tasks, until they are full.
TILES, MOST_TILES = 64, 2_000
TILE_ROWS = 1 << 19
BLOCK_CELLS = 1 << 20
CHUNK_HASHES = 1 << 16


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text; zero without words. Only A to Z are lower-cased."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK_HASHES):
        part = hashes[at:at + CHUNK_HASHES].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id and print (the fingerprint as a signed long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py()) for text in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def _quarter_counts(value: Column) -> list[Column]:
    """Population count of each quarter of a 64-bit number."""
    return [F.bit_count(F.shiftrightunsigned(value, QUARTER_BITS * k).bitwiseAND(F.lit((1 << QUARTER_BITS) - 1)))
            for k in range(4)]


def plan_tiles(counts: np.ndarray, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tiles of about ``most`` rows for cells with the given quarter counts.

    Returns the first tile of each cell, over how many tiles its rows are spread, and
    the pairs of tiles (each with itself too) that can hold fingerprints within the radius.
    """
    first, spread, boxes = np.zeros(len(rows), dtype=int), np.ones(len(rows), dtype=int), []
    waiting = [np.arange(len(rows))] if len(rows) else []
    while waiting:
        own = waiting.pop()
        low, high, total = counts[own].min(axis=0), counts[own].max(axis=0), int(rows[own].sum())
        if total <= most or (low == high).all():
            first[own], spread[own] = len(boxes), -(-total // most)
            boxes += [(low, high)] * -(-total // most)
            continue
        axis = int((high - low).argmax())
        own = own[np.argsort(counts[own, axis], kind="stable")]
        edges = np.flatnonzero(np.diff(counts[own, axis])) + 1
        cut = edges[np.abs(2 * np.cumsum(rows[own])[edges - 1] - total).argmin()]
        waiting += [own[:cut], own[cut:]]
    low, high = (np.array([box[side] for box in boxes], dtype=int).reshape(-1, 4) for side in (0, 1))
    apart = np.zeros((len(boxes), len(boxes)), dtype=int)
    for k in range(4):
        gap = low[:, None, k] - high[None, :, k]
        apart += np.maximum(0, np.maximum(gap, gap.T))
    return first, spread, np.argwhere(np.triu(apart <= RADIUS))


def linked_in_tiles(left: np.ndarray, right: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that are linked between two tiles (or within one), and the smallest place of their group.

    The places count through the left tile and then the right one.
    """
    own = right is None
    right = left if own else right
    shift, parent = 0 if own else len(left), np.arange(len(left) + (0 if own else len(right)))
    order, other = (np.argsort(np.bitwise_count(side), kind="stable") for side in (left, right))
    ones = np.bitwise_count(right[other]).astype(int)

    def top(place: int) -> int:
        while parent[place] != place:
            parent[place] = place = parent[parent[place]]
        return place

    height = max(1, BLOCK_CELLS // max(1, len(right)))
    for at in range(0, len(left), height):
        rows = order[at:at + height]
        least, most = (int(np.bitwise_count(left[rows[k]])) for k in (0, -1))
        start, stop = np.searchsorted(ones, [least - RADIUS, most + RADIUS + 1])
        if own:
            start = max(start, at)
        columns = other[start:stop]
        near = np.bitwise_count(left[rows][:, None] ^ right[columns][None, :]) <= RADIUS
        row, column = np.nonzero(near)
        cuts = np.flatnonzero(np.diff(row)) + 1
        for found, number in zip(np.split(column, cuts), row[[0, *cuts]] if len(row) else [], strict=False):
            tops = {top(int(p)) for p in np.unique(parent[columns[found] + shift])} | {top(int(rows[number]))}
            if len(tops) > 1:
                parent[list(tops)] = min(tops)
        while (parent[parent] != parent).any():
            parent = parent[parent]
    groups, sizes = np.unique(parent, return_counts=True)
    places = np.flatnonzero(np.isin(parent, groups[sizes > 1]))
    return places, parent[places]


def linked_prints(prints: DataFrame) -> DataFrame:
    """(print, root) links that join all distinct fingerprints within the radius of each other."""
    spark = prints.sparkSession
    cells = prints.select("print", F.array(*_quarter_counts(F.col("print"))).alias("cell"))
    histogram = cells.groupBy("cell").count().toPandas()  # at most 17 to the 4th power rows
    rows = histogram["count"].to_numpy(dtype=np.int64)
    counts = np.array(histogram["cell"].tolist(), dtype=int).reshape(-1, 4)
    total = int(rows.sum())
    first, spread, pairs = plan_tiles(counts, rows, max(1, min(total // TILES, TILE_ROWS), total // MOST_TILES))
    places = spark.createDataFrame([(c.tolist(), int(f), int(s)) for c, f, s in zip(counts, first, spread, strict=True)],
                                   "cell array<int>, first int, spread int")
    meetings = spark.createDataFrame([(int(tile), int(a), int(b)) for a, b in pairs for tile in {a, b}],
                                     "tile int, left int, right int")
    tile = F.col("first") + F.pmod(F.xxhash64("print"), F.col("spread")).cast("int")
    tiles = cells.join(places, "cell").groupBy(tile.alias("tile")).agg(F.collect_list("print").alias("prints"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        values = np.concatenate(pair["prints"].to_list())
        at, root = linked_in_tiles(*[np.asarray(prints).view(np.uint64) for prints in pair["prints"]])
        return pd.DataFrame({"print": values[at], "root": values[root]})

    return (tiles.join(meetings, "tile").groupBy("left", "right").applyInPandas(compare, "print long, root long")
            .where("print <> root"))


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id that can be reached over fingerprints with at most
    three differing bits. Null, empty and wordless texts have fingerprint zero, which
    links like any other. A row with a null id belongs to its component; one of null
    ids alone has a null component_id. Repeated rows and ids keep their rows, other
    columns are not read, and an empty table gives no rows.
    """
    prints = store(fingerprints(docs, id_col, text_col), "simhash-prints")
    classes = store(prints.groupBy("print").agg(F.min("id").alias("least")), "simhash-classes")
    links = store(linked_prints(classes.select("print")).distinct(), "simhash-links")
    roots = connected(links).toDF("print", "root")
    rooted = classes.join(roots, "print")
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component"))
    joined = rooted.select("print", "root").join(smallest, "root").select("print", "component")
    alone = classes.join(roots, "print", "left_anti").select("print", F.col("least").alias("component"))
    return (prints.join(joined.unionByName(alone), "print")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.col("component").alias("component_id")))


def run_document_simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return simhash_components(read_table(spark, sf_dir, "documents"))
