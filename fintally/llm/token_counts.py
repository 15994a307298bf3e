"""Token counts of texts under a byte-level BPE vocabulary.

Texts are split into pre-tokens; the distinct new ones of a batch are held as one
flat symbol array with sequence numbers. Each pass finds the lowest-ranked
adjacent pair of every sequence and merges all its occurrences at once; what
survives when no pair has a rank is the number of tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.common import read_table, tokenizer_text

# The split pattern of byte-level BPE vocabularies.
PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_RANK = np.iinfo(np.int64).max
CACHED_WORDS = 500_000


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeTable:
    """Ranks and products of symbol pairs, as sorted arrays."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        self.byte_ids = np.array([vocab[s] for _, s in sorted(_byte_symbols().items())], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.products = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def _ranks_at(self, at: np.ndarray, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each of the places ``at``; a word's last symbol begins none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        paired = (after > at) & (owner[at] == owner[after])
        return np.where(paired, self.rank(symbols[at], symbols[after]), NO_RANK)

    def count(self, words: list[str]) -> np.ndarray:
        """Number of symbols that each pre-token keeps after all merges."""
        raw = [w.encode("utf-8") for w in words]
        sizes = np.array([len(r) for r in raw], dtype=np.int64)
        counts = sizes.copy()
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, owner)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(np.r_[starts, len(owner)])
            chosen = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks != NO_RANK))
            # In a run such as "aaaa" every other pair merges, from the left.
            first = np.r_[True, np.diff(chosen) != 1] if len(chosen) else np.array([], dtype=bool)
            run_start = np.maximum.accumulate(np.where(first, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run_start) % 2 == 0]
            symbols[chosen] = self.products[ranks[chosen]]
            changed = np.zeros(len(symbols), dtype=bool)  # pairs with a merged symbol on either side
            changed[chosen] = changed[chosen - 1] = True
            keep = np.repeat(lowest != NO_RANK, lengths)  # finished words leave
            keep[chosen + 1] = False
            np.subtract.at(counts, owner[chosen], 1)
            symbols, owner, ranks, changed = symbols[keep], owner[keep], ranks[keep], np.flatnonzero(changed[keep])
            ranks[changed] = self._ranks_at(changed, symbols, owner)
        return counts


def _counter(definition: str):
    table = MergeTable(definition)
    pattern = regex.compile(PRE_TOKENS)
    special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        words, specials = [], []
        for text in texts:
            parts = special.split(text) if special else [text]
            specials.append(len(parts) - 1)
            words.append([w for part in parts for w in pattern.findall(part)])
        if len(known) > CACHED_WORDS:
            known.clear()
        new = list({w for found in words for w in found if w not in known})
        if new:
            known.update(zip(new, table.count(new).tolist(), strict=True))
        return [n + sum(map(known.__getitem__, found)) for n, found in zip(specials, words, strict=True)]

    return count


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """``id_col``, n_bytes, n_tokens and over_limit (n_tokens > ``limit``) of every text.

    A null text counts as empty: no bytes, no tokens. Rows with a null or repeated
    id stay as they are; other columns are not read. Special strings inside a text
    count as one token each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(definition)
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                n_tokens = pa.array(count(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("n_bytes"), n_tokens],
                                                 ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))


def run_document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document under the 50k byte-level vocabulary."""
    return count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_text("byte_bpe_50k.json"))
