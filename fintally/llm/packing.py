"""Packing of documents into training sequences of fixed length.

Lengths are packed, not documents: the histogram of piece lengths has at most
``capacity`` rows whatever the size of the corpus. Lengths are placed longest
first, each into the shortest pack that is open, and only the count of each
packing pattern is kept. Pieces then find their place in a pattern by their rank
among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fintally.llm.common import giving_back, read_table, store, text_encoder, tokenizer_text

CAPACITY = 2048
END_ID = 1
CHUNK_BYTES = 1 << 21  # packing often follows other steps whose Python workers still hold memory


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Packing patterns and how often each is used.

    A pattern lists (length, how many) in the order of placement.
    """
    open_packs: dict[int, Counter] = defaultdict(Counter)  # free room -> pattern -> count
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        placed: list[tuple[int, tuple, int]] = []
        while left:
            room = max((r for r, packs in open_packs.items() if packs and r >= length), default=None)
            if room is None:
                pattern, packs, room = (), left, capacity
            else:
                pattern, packs = open_packs[room].popitem()
            fit = min(room // length, left)
            used = min(packs, left // fit)
            if pattern and packs > used:
                open_packs[room][pattern] += packs - used
            placed.append((room - fit * length, (*pattern, (length, fit)), used))
            left -= used * fit
        for room, pattern, used in placed:
            open_packs[room][pattern] += used
    return [(pattern, n) for packs in open_packs.values() for pattern, n in packs.items()]


def _places(patterns, capacity: int) -> dict[str, np.ndarray]:
    """Ranges of ranks within each length, with the sequence and offset where each begins."""
    rows, next_rank, sequence = [], Counter(), 0
    for pattern, packs in sorted(patterns):
        offset = 0
        for length, fit in pattern:
            rows.append((length, next_rank[length], sequence, offset, fit))
            next_rank[length] += packs * fit
            offset += length * fit
        sequence += packs
    rows.sort()
    columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "offset", "fit"), columns, strict=True))


def split_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every tokenised document."""
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens"]
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        for batch in batches:
            for first, encoded in encoder.encode_column(batch.column("text"), CHUNK_BYTES):
                rows = []
                for row, ids in enumerate(encoded, first):
                    ids += end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at:at + 4 * capacity]
                        rows.append((row, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                row, *numbers = (pa.array(column, pa.int64()) for column in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(row), *numbers], columns)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(giving_back(run), f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: the id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset. A null or empty text is a document of its end token
    alone. Rows with a null or repeated id are packed like any other. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    pieces = store(split_documents(docs, definition, capacity, end_id, id_col, text_col), "packing-pieces")
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A common length is ranked in shares, each of which begins where the one before it ends.
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(shares)))
    counts = pieces.groupBy("length", "share").count()
    begins = counts.select("length", "share", (F.sum("count").over(
        Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(pack_histogram(histogram, capacity), capacity)
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("id", "start", "ids_crc32")) - 1
    # Ids travel as text, since pandas turns numbers beside a null into floats.
    ranked = (pieces.withColumn("within", within).join(begins, ["length", "share"])
              .select(F.col("id").cast("string").alias("id"), "start", "length", "ids_crc32", "doc_tokens",
                      (F.col("before") + F.col("within")).alias("rank")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = (places["length"] << 44) + places["rank"]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            at = np.searchsorted(keys, (length << 44) + rank, side="right") - 1
            pack, slot = np.divmod(rank - places["rank"][at], places["fit"][at])
            batch["sequence_id"] = places["sequence"][at] + pack
            batch["offset"] = places["offset"][at] + slot * length
            yield batch

    kind = pieces.schema["id"].dataType.simpleString()
    placed = ranked.mapInPandas(place, "id string, start long, length long, ids_crc32 long, doc_tokens long, "
                                       "sequence_id long, offset long")
    return placed.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)


def run_packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens of the 50k byte-level vocabulary."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_text("byte_bpe_50k.json"))
