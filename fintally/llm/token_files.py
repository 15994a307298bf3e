"""Token ids stored with a static range asymmetric numeral system (rANS).

One frequency table over the whole corpus is shared by all blocks. A block holds
whole documents and is independent of the others: ``LANES`` interleaved coder
states, the words they emit, checkpoints from which decoding can start in the
middle, and a checksum. Blocks are rows of a Parquet table (``part``, ``block``,
``payload``) whose parts follow ascending document id, so that Spark's commit
protocol makes the files whole even when executors are lost.

A payload is little-endian: a header of five 32-bit numbers (ids, documents,
words, checkpoints, CRC-32 of the ids), the number of ids of each document
(32 bits), the checkpoints (one 64-bit word position and ``LANES`` 64-bit states
each), and the 32-bit words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fintally.llm.common import crc32_of_ids, giving_back, read_table, store, text_encoder, tokenizer_text
from fintally.session import new_run_dir

LANES = 256
CHECKPOINT_STEPS = 256
BLOCK_IDS = 4 * CHECKPOINT_STEPS * LANES
SCALE_BITS = 22
LOW = np.uint64(1 << 31)
END_ID = 2


def scaled_frequencies(counts: np.ndarray, bits: int = SCALE_BITS) -> np.ndarray:
    """Frequencies that sum to ``2**bits`` and are above zero wherever a count is."""
    total = int(counts.sum())
    if not total:
        return counts.astype(np.uint64)
    size = 1 << bits
    spare = size - int((counts > 0).sum())
    scaled = np.floor(counts / total * spare).astype(np.int64) + (counts > 0)
    scaled[int(counts.argmax())] += size - int(scaled.sum())
    return scaled.astype(np.uint64)


class Coder:
    """Encodes and decodes blocks under one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.freq = frequencies
        self.begin = np.r_[np.uint64(0), np.cumsum(frequencies)[:-1]].astype(np.uint64)

    @cached_property
    def symbols(self) -> np.ndarray:
        """The id that each of the ``2**SCALE_BITS`` slots stands for."""
        return np.repeat(np.arange(len(self.freq), dtype=np.int32), self.freq.astype(np.int64))

    def encode(self, lengths: list[int], ids: np.ndarray) -> bytes:
        steps = -(-len(ids) // LANES)
        states = np.full(LANES, LOW, dtype=np.uint64)
        shift, bits = np.uint64(32), np.uint64(SCALE_BITS)
        words, saved, emitted = [], [], 0
        places = ids.astype(np.intp)  # numpy looks up other types of index more slowly
        for step in range(steps - 1, -1, -1):
            symbols = places[step * LANES:(step + 1) * LANES]
            n = len(symbols)
            freq, state = self.freq[symbols], states[:n]
            full = state >= freq << np.uint64(63 - SCALE_BITS)
            out = (state[full] & np.uint64(0xFFFFFFFF)).astype("<u4")
            words.append(out)
            emitted += len(out)
            state = np.where(full, state >> shift, state)
            states[:n] = (state // freq << bits) + state % freq + self.begin[symbols]
            if step % CHECKPOINT_STEPS == 0:
                saved.append((emitted, states.copy()))
        saved.reverse()
        stream = np.concatenate(words[::-1]) if words else np.array([], dtype="<u4")
        header = np.array([len(ids), len(lengths), len(stream), len(saved), crc32_of_ids(ids)], dtype="<u4")
        points = b"".join(np.array([emitted - at], dtype="<u8").tobytes() + states.astype("<u8").tobytes()
                          for at, states in saved)
        return header.tobytes() + np.array(lengths, dtype="<u4").tobytes() + points + stream.tobytes()

    def decode(self, payload: bytes, first_checkpoint: int = 0,
               last_checkpoint: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Document lengths, and the ids from one checkpoint up to another (to the end by default).

        A whole block is held against its checksum.
        """
        n_ids, n_docs, n_words, n_saved, crc = map(int, np.frombuffer(payload, "<u4", 5))
        lengths = np.frombuffer(payload, "<u4", n_docs, 20)
        at = 20 + 4 * n_docs
        points = np.frombuffer(payload, "<u8", n_saved * (LANES + 1), at).reshape(n_saved, LANES + 1)
        stream = np.frombuffer(payload, "<u4", n_words, at + points.nbytes)
        stop = n_saved if last_checkpoint is None else min(last_checkpoint, n_saved)
        begin = first_checkpoint * CHECKPOINT_STEPS * LANES
        ids = np.empty(max(0, min(n_ids, stop * CHECKPOINT_STEPS * LANES) - begin), dtype="<u4")
        if len(ids):
            position, states = int(points[first_checkpoint, 0]), points[first_checkpoint, 1:].astype(np.uint64)
            mask, bits = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
            for k in range(0, len(ids), LANES):
                n = min(LANES, len(ids) - k)
                state = states[:n]
                slot = state & mask
                symbols = self.symbols[slot.view(np.int64)].astype(np.intp)
                ids[k:k + n] = symbols
                state = self.freq[symbols] * (state >> bits) + slot - self.begin[symbols]
                low = np.flatnonzero(state < LOW)
                state[low] = state[low] << np.uint64(32) | stream[position:position + len(low)]
                position += len(low)
                states[:n] = state
        if first_checkpoint == 0 and stop == n_saved and crc32_of_ids(ids) != crc:
            raise ValueError("a block of token ids does not match its checksum")
        return lengths, ids


def id_type(definition: str, end_id: int = END_ID) -> str:
    """The narrowest of 16-bit and 32-bit integers that holds every id of a vocabulary and the end id."""
    from tokenizers import Tokenizer

    largest = max([end_id, *Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values()])
    return "<u2" if largest < 1 << 16 else "<u4"


def tokenize(docs: DataFrame, definition: str, end_id: int = END_ID, id_col: str = "doc_id",
             text_col: str = "text", dtype: str = "<u4") -> DataFrame:
    """The id and the token ids of every whole text, end id included, as binary with integers of type ``dtype``."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        for batch in batches:
            for first, encoded in encoder.encode_column(batch.column("text")):
                narrow = [np.frombuffer(ids + end, "<u4").astype(dtype).tobytes() for ids in encoded]
                ids = pa.array(narrow, pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(ids)), ids], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(giving_back(run), f"id {rows.schema['id'].dataType.simpleString()}, ids binary")


def token_frequencies(tokens: DataFrame, dtype: str = "<u4") -> np.ndarray:
    """Scaled frequencies of all ids; the vocabulary bounds what reaches the driver."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            part = np.bincount(np.frombuffer(b"".join(batch["ids"]), dtype), minlength=len(counts))
            part[:len(counts)] += counts
            counts = part
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"token": used, "n": counts[used]})

    rows = tokens.select("ids").mapInPandas(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    counts = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, dtype=np.int64)
    counts[found["token"].to_numpy(dtype=np.int64)] = found["n"]
    return scaled_frequencies(counts)


def encode_blocks(tokens: DataFrame, frequencies: np.ndarray, dtype: str = "<u4") -> DataFrame:
    """Blocks (part, block, ids_before within the part, doc_ids, payload) in ascending id order.

    Ids travel as text, since pandas turns numbers beside a null into floats.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, block, before = Coder(frequencies), 0, 0
        doc_ids, pieces, held, part = [], [], 0, None

        def finished() -> pd.DataFrame:
            payload = coder.encode([len(p) for p in pieces], np.concatenate(pieces))
            return pd.DataFrame({"part": [part], "block": [block], "ids_before": [before],
                                 "doc_ids": [doc_ids], "payload": [payload]})

        for batch in batches:
            for part, doc_id, ids in zip(batch["part"], batch["id"], batch["ids"], strict=True):
                doc_ids.append(doc_id)
                pieces.append(np.frombuffer(ids, dtype))
                held += len(pieces[-1])
                if held >= BLOCK_IDS:
                    yield finished()
                    block, before = block + 1, before + held
                    doc_ids, pieces, held = [], [], 0
        if pieces:
            yield finished()

    kind = tokens.schema["id"].dataType.simpleString()
    parts = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (tokens.repartitionByRange(parts, "id").sortWithinPartitions("id", "ids")
               .select(F.spark_partition_id().alias("part"), F.col("id").cast("string").alias("id"), "ids"))
    blocks = ordered.mapInPandas(run, "part int, block int, ids_before long, doc_ids array<string>, payload binary")
    return blocks.withColumn("doc_ids", F.col("doc_ids").cast(f"array<{kind}>"))


def read_documents(blocks: DataFrame, frequencies: np.ndarray, id_col: str = "doc_id") -> DataFrame:
    """Decode every block: ``id_col``, start, n_tokens and ids_crc32 of each document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in batch.itertuples():
                lengths, ids = coder.decode(row.payload)
                ends = np.cumsum(lengths, dtype=np.int64)
                yield pd.DataFrame({
                    "part": row.part, "id": list(row.doc_ids), "start": row.ids_before + ends - lengths,
                    "n_tokens": lengths.astype(np.int64),
                    "ids_crc32": [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, lengths, strict=True)]})

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    docs = (blocks.select("part", "ids_before", F.col("doc_ids").cast("array<string>").alias("doc_ids"), "payload")
            .mapInPandas(run, "part int, id string, start long, n_tokens long, ids_crc32 long")
            .withColumn("id", F.col("id").cast(kind)))
    # One row for each part: what comes before it is a sum over the smaller parts.
    sizes = store(docs, "token-documents")
    before = (sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    return (sizes.join(F.broadcast(before), "part")
            .select(F.col("id").alias(id_col), (F.col("start") + F.col("before")).alias("start"),
                    "n_tokens", "ids_crc32"))


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Tokenise ``docs`` and write their ids below ``folder``: ``blocks`` and the ``frequencies`` that decode them.

    A null or empty text holds its end id alone; null ids come first; repeated ids
    keep one entry each.
    """
    dtype = id_type(definition, end_id)  # half the disk and shuffle for most vocabularies
    tokens = store(tokenize(docs, definition, end_id, id_col, text_col, dtype), "token-ids")
    frequencies = token_frequencies(tokens, dtype)
    used = np.flatnonzero(frequencies)
    table = pd.DataFrame({"token": used, "frequency": frequencies[used].astype(np.int64)})
    (docs.sparkSession.createDataFrame(table, "token long, frequency long").coalesce(1)
     .write.parquet(f"{folder}/frequencies"))
    encode_blocks(tokens, frequencies, dtype).write.parquet(f"{folder}/blocks")


def stored_frequencies(spark: SparkSession, folder: str) -> np.ndarray:
    """The frequency table of the files below ``folder``, one number for each token id."""
    table = spark.read.parquet(f"{folder}/frequencies").toPandas()
    frequencies = np.zeros(int(table["token"].max()) + 1 if len(table) else 1, dtype=np.uint64)
    frequencies[table["token"].to_numpy(dtype=np.int64)] = table["frequency"].to_numpy(dtype=np.uint64)
    return frequencies


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, start, n_tokens and ids_crc32 of every document, decoded from the files below ``folder`` alone."""
    return read_documents(spark.read.parquet(f"{folder}/blocks"), stored_frequencies(spark, folder), id_col)


def run_document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's ids under the 49k word vocabulary, as read back from their files."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), tokenizer_text("word_bpe_49k.json"), folder)
    return read_token_files(spark, folder)
