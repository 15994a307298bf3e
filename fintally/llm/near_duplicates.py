"""Groups of near-duplicate texts by ProbMinHash, banding and verification.

Each shingle of five words is a Poisson process whose rate is the shingle's
weight; every arrival falls into a random register, and a register keeps its
earliest one. A shingle stops as soon as its next arrival is later than all
registers, so long texts cost little more than one arrival per shingle. Two texts
agree in a register with the probability Jaccard similarity of their shingles.

Texts that agree in a whole band meet in a bucket. The texts of a large bucket are
dealt into shares, and every two shares meet in a block of their own, so that each
pair is compared and no task grows with the bucket. All pairs that look alike are
verified on their full shingle sets in the block of the first band they agree in,
and the links are joined into groups.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.common import WordHashes, giving_back, mix, read_table, store, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 6
REGISTERS = BANDS * BAND_ROWS
SHARE_ROWS = 6000
# Estimates have a standard deviation of about 0.04.
LIKELY = SIMILARITY - 0.2
WORD = re.compile(r"\w+")
CHUNK_SHINGLES = 1_000_000
FILTER_BITS = 24


def prob_min_hash(shingles: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """The shingle that arrives first in each register, for texts that each have a shingle."""
    sizes = [len(s) for s in shingles]
    doc = np.repeat(np.arange(len(sizes)), sizes)
    element, rate = np.concatenate(shingles), np.concatenate(weights)
    first = np.full(len(sizes) * REGISTERS, np.inf)
    owner = np.zeros(len(first), dtype=np.uint64)
    time, turn = np.zeros(len(element)), 0
    while len(element):
        turn += 1
        draw = mix(element + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / rate
        register = doc * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        owner[register[won]] = element[won]
        active = time < first.reshape(-1, REGISTERS).max(axis=1)[doc]
        element, rate, time, doc = element[active], rate[active], time[active], doc[active]
    return owner.reshape(-1, REGISTERS)


def _words_and_key(text: str) -> tuple[list[str], bytes]:
    words = WORD.findall(text.lower())
    return words, hashlib.md5(" ".join(words).encode("utf-8")).digest()


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, key of the word sequence, buckets, one byte per register, and the distinct shingles.

    A bucket is the number of a band followed by the bytes of its registers.
    """
    def chunk(ids, keys, shingles, weights) -> pd.DataFrame:
        out = pd.DataFrame({"id": ids, "key": keys})
        full = [i for i, s in enumerate(shingles) if len(s)]
        bands, registers = [None] * len(ids), [b""] * len(ids)
        if full:
            owners = prob_min_hash([shingles[i] for i in full], [weights[i] for i in full])
            own_bytes = mix(owners).astype(np.uint8)
            buckets = np.zeros((len(full), BANDS), dtype=np.int64) + np.arange(BANDS)
            for row in range(BAND_ROWS):
                buckets = buckets << 8 | own_bytes[:, row::BAND_ROWS]
            for i, band, own in zip(full, buckets, own_bytes, strict=True):
                bands[i], registers[i] = band, own.tobytes()
        out["bands"], out["registers"] = bands, registers
        out["shingles"] = [np.unique((s >> np.uint64(32)).astype("<u4")).tobytes() for s in shingles]
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            held, size = ([], [], [], []), 0
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                words, key = _words_and_key(text)
                hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
                shingles, counts = np.unique(window_hashes(hashes, SHINGLE_WORDS), return_counts=True)
                for values, value in zip(held, (doc_id, key, shingles, 1 + np.log(counts)), strict=True):
                    values.append(value)
                size += len(shingles)
                if size > CHUNK_SHINGLES:
                    yield chunk(*held)
                    held, size = ([], [], [], []), 0
            if held[0]:
                yield chunk(*held)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Ids travel as text, since pandas turns numbers beside a null into floats.
    sketches = rows.withColumn("id", F.col("id").cast("string")).mapInPandas(
        giving_back(run), "id string, key binary, bands array<long>, registers binary, shingles binary")
    return sketches.withColumn("id", F.col("id").cast(rows.schema["id"].dataType))


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int, int, int]]]]:
    """Rows with the places (start, left end, right start, stop) of their blocks.

    Rows come sorted by block and share; a block may go on in the next batch. The
    rows before the left end meet the later ones from the right start on.
    """
    def placed(rows, starts):
        share, left, right = (rows[c].to_numpy() for c in ("share", "left", "right"))
        for start, stop in zip(starts, [*starts[1:], len(rows)], strict=True):
            if left[start] == right[start]:
                yield start, stop, start, stop
            else:
                middle = start + int(np.searchsorted(share[start:stop], right[start]))
                yield start, middle, middle, stop

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        ids = rows[["bucket", "left", "right"]].to_numpy()
        starts = [0, *(np.flatnonzero((ids[1:] != ids[:-1]).any(axis=1)) + 1).tolist()] if len(rows) else [0]
        rest = rows.iloc[starts[-1]:].reset_index(drop=True)
        if len(starts) > 1:
            rows = rows.iloc[:starts[-1]]
            yield rows, list(placed(rows, starts[:-1]))
    if rest is not None and len(rest):
        yield rest, list(placed(rest, [0]))


def _likely(values: np.ndarray, band: int, block: tuple[int, int, int, int]) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a block, each with those it meets that look like it and agree with it in no earlier band."""
    start, left_end, right_start, stop = block
    for i in range(start, left_end):
        first = max(i + 1, right_start)
        equal = values[first:stop] == values[i]
        at = np.flatnonzero(np.count_nonzero(equal, axis=1) >= LIKELY * REGISTERS)
        if len(at):
            at = at[equal[at].reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1) == band]
            if len(at):
                yield i, at + first


def _registers_and_bands(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(b"".join(rows["registers"]), dtype=np.uint8).reshape(-1, REGISTERS)
    return values, rows["bucket"].to_numpy() >> 8 * BAND_ROWS


def _with_partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows that have a likely partner in their block."""
    for rows, blocks in _whole_blocks(batches):
        values, bands = _registers_and_bands(rows)
        keep = np.zeros(len(rows), dtype=bool)
        for block in blocks:
            for i, at in _likely(values, bands[block[0]], block):
                keep[i] = keep[at] = True
        yield rows.loc[keep, ["bucket", "left", "right", "share", "key"]]


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each row with links in its block: how many, and the smallest key that they lead to."""
    for rows, blocks in _whole_blocks(batches):
        values, bands = _registers_and_bands(rows)
        keys, shingles, found = rows["key"].tolist(), rows["shingles"].tolist(), []
        for block in blocks:
            start, stop = block[0], block[3]
            sets = [np.frombuffer(s, "<u4") for s in shingles[start:stop]]
            sizes = np.array([len(s) for s in sets])
            distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            sets = np.split(numbers, np.cumsum(sizes)[:-1])
            ordered = sorted(keys[start:stop])
            place = {key: n for n, key in enumerate(ordered)}
            root = np.array([place[key] for key in keys[start:stop]])
            links, held = np.zeros(len(sets), dtype=np.int64), np.zeros(len(distinct), dtype=np.int64)
            for i, at in _likely(values, bands[start], block):
                i, at = i - start, at - start
                held[sets[i]] = 1
                common = np.add.reduceat(held[np.concatenate([sets[j] for j in at])],
                                         np.cumsum(sizes[at]) - sizes[at])
                held[sets[i]] = 0
                at = at[common >= SIMILARITY * (sizes[i] + sizes[at] - common)]
                links[i] += len(at)
                links[at] += 1
                if (root[at] != root[i]).any():
                    joined = np.isin(root, [root[i], *root[at]])
                    root[joined] = root[joined].min()
            found += [(keys[start + i], ordered[root[i]], links[i]) for i in np.flatnonzero(links)]
        yield pd.DataFrame(found, columns=["key", "root", "n"])


def _with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` with one of ``keys``; nearly all others are left out before the join moves them.

    The filter has one bit for each beginning of a key, 2 MB in all, however many keys there are.
    """
    place = F.conv(F.hex(F.substring("key", 1, FILTER_BITS // 8)), 16, 10).cast("long") + 1
    maps = (keys.groupBy(F.bitmap_bucket_number(place).alias("number"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    size = 1 << 12  # bytes of one map
    present = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    for number, bits in maps:
        present[(number - 1) * size:number * size] = np.frombuffer(bits, np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([int.from_bytes(key.as_py()[:FILTER_BITS // 8]) for key in batch.column("key")], dtype=np.int64)
            yield batch.filter(pa.array((present[first >> 3] >> (first & 7) & 1).astype(bool)))

    return rows.mapInArrow(giving_back(run), rows.schema).join(keys, "key", "left_semi")


def verified_links(sketches: DataFrame) -> DataFrame:
    """(key, root, n): a text has n links in a block, and they lead to root. Every link counts in one block only."""
    block = ["bucket", "left", "right"]
    texts = store(sketches.where("bands is not null").groupBy("key").agg(
        F.first("bands").alias("bands"), F.first("registers").alias("registers")), "near-texts")
    rows = texts.select("key", F.explode("bands").alias("bucket"))
    # A bucket with the members of one in an earlier band, whose number is smaller, can give no new pair.
    shared = (rows.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("members"))
              .where("n > 1").groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "n"))
    shares = F.ceil(F.col("n") / SHARE_ROWS).cast("int")
    share = F.pmod(F.xxhash64("key"), shares).cast("int")
    others = F.transform(F.sequence(F.lit(0), shares - 1), lambda other: F.struct(
        F.least("share", other).alias("left"), F.greatest("share", other).alias("right")))
    dealt = (rows.join(shared, "bucket").withColumn("share", share).select("key", "bucket", "share", F.inline(others))
             .join(texts.select("key", "registers"), "key"))

    def in_blocks(df: DataFrame) -> DataFrame:
        return df.repartition(*block).sortWithinPartitions(*block, "share")

    place = "bucket long, left int, right int, share int, key binary"
    alike = store(in_blocks(dealt).mapInPandas(giving_back(_with_partners), place), "near-blocks")
    sets = (_with_keys(sketches.select("key", "registers", "shingles"), alike.select("key").distinct())
            .dropDuplicates(["key"]))
    return in_blocks(alike.join(sets, "key")).mapInPandas(giving_back(_verified), "key binary, root binary, n long")


def connected(links: DataFrame) -> DataFrame:
    """(key, root) for every linked key: the smallest key that links lead to."""
    both = store(links.toDF("key", "next").union(links.select(*reversed(links.columns))), "near-links")
    labels = both.groupBy("key").agg(F.min("next").alias("root")).select("key", F.least("key", "root").alias("root"))
    labels = store(labels, "near-labels")
    while True:
        near = (both.join(labels.withColumnRenamed("key", "next"), "next").groupBy("key")
                .agg(F.min("root").alias("near")))
        further = labels.select(F.col("key").alias("root"), F.col("root").alias("beyond"))
        moved = store(labels.join(near, "key").join(further, "root")
                      .select("key", F.least("near", "beyond").alias("new"), F.col("root").alias("old")),
                      "near-labels")
        labels = moved.select("key", F.least("new", "old").alias("root"))
        if moved.where("new < old").isEmpty():
            return labels


def _members(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, key, root (the same throughout a group) and n_links of every document."""
    sketches = store(sketch(docs, id_col, text_col), "near-sketches")
    links = store(verified_links(sketches), "near-verified")
    roots = connected(links.where("key <> root").select("key", "root").distinct())
    degree = links.groupBy("key").agg(F.sum("n").alias("n_links"))
    return (sketches.select("id", "key").join(roots.join(degree, "key"), "key", "left")
            .select("id", "key", F.coalesce("root", "key").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, group_id (smallest id of the group), group_size, n_links.

    Texts with the same words in the same order are one class; n_links counts the
    other classes that are verified to be like it. Null, empty and wordless texts
    form one class. A row with a null id belongs to its group like any other; a
    group of null ids alone has a null group_id. Repeated ids keep their rows.
    """
    members = _members(docs, id_col, text_col)
    groups = members.groupBy("root").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size"))
    return (members.join(groups, "root")
            .select(F.col("id").alias(id_col), "group_id", "group_size", "n_links"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: one with the smallest id, null ids last.

    Rows are told apart by id and words, so different texts with the same id or none are all kept.
    """
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: _words_and_key(text)[1])

    first = (_members(docs, id_col, text_col).groupBy("root")
             .agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "key")).alias("first"))
             .select(F.col("first.id").alias("_first_id"), F.col("first.key").alias("_first_key")))
    key = F.pandas_udf(keys, "binary")
    keyed = docs.withColumn("_key", key(F.coalesce(F.col(text_col), F.lit(""))))
    same = (F.col("_key") == F.col("_first_key")) & F.col(id_col).eqNullSafe(F.col("_first_id"))
    return keyed.join(first, same, "left_semi").dropDuplicates(["_key"]).drop("_key")


def run_near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))
