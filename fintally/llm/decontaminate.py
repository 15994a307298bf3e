"""Finds benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, units after a number and capitalised names turn into
typed placeholders. A capitalised word at the start of a sentence may or may not be a
name, so each text has two templates, one for each reading. Windows of five template
words are joined by hash. Where a document and an item line up, the values must
correspond: one value of the item always stands for one value in the document. An item
is found when at least 80 percent of its windows are, in either reading. Items of fewer
than five words have too little form of their own and are found word for word only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.common import WordHashes, giving_back, read_table, store, window_hashes

WINDOW = 5
SHARE = 0.8
FILTER_BITS = 24
# Units that may follow a number.
UNITS = frozenset("mm cm m km g kg mg t l ml s h min hours hour minutes minute days day weeks week years year "
                  "miles mile feet foot inches inch pounds pound dollars dollar euros euro cents cent percent".split())
TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d]+|[.!?\n%$€£]")


# Readings of a capitalised word at the start of a sentence, as bits.
AS_WORD, AS_NAME = 1, 2


def template(text: str) -> tuple[list[str], list[str | None], list[int]]:
    """Template words, the value behind each placeholder, and where capitalised words start a sentence."""
    words, values, openers, starts, after_number = [], [], [], True, False
    for token in TOKEN.findall(text):
        kind = None
        if token in ".!?\n":
            starts, after_number = True, False
            continue
        if token[0].isdigit():
            kind = "<number>"
        elif token in "%$€£" or after_number and token.lower() in UNITS:
            kind = "<unit>"
        elif token.istitle():
            if starts:
                openers.append(len(words))
            else:
                kind = "<name>"
        words.append(kind or token.lower())
        values.append(token if kind else None)
        starts, after_number = False, kind == "<number>"
    return words, values, openers


def _text_windows(text: str, known: WordHashes, sizes: list[int]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, list]]:
    """(size, reading, places, hashes, values) of the windows of a text.

    Windows without a sentence's first word are the same in both readings and come once.
    """
    words, values, openers = template(text)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    named, names = hashes.copy(), list(values)
    named[openers] = known["<name>"]
    for at in openers:
        names[at] = words[at]
    for size in sizes:
        if size > len(words):
            continue
        plain = window_hashes(hashes, size)
        if size < WINDOW:
            yield size, AS_WORD, np.arange(len(plain)), plain, values
            continue
        other = window_hashes(named, size)
        same = plain == other
        for reading, found, at in ((AS_WORD | AS_NAME, plain, same), (AS_WORD, plain, ~same), (AS_NAME, other, ~same)):
            at = np.flatnonzero(at)
            yield size, reading, at, found[at], names if reading == AS_NAME else values


def _windows(rows: DataFrame, sizes: list[int] | None = None, present: np.ndarray | None = None) -> DataFrame:
    """(key, size, n_windows, reading, at, hash, values) of template windows.

    Without ``sizes`` a text has windows of five words, or a single one if it is
    shorter. Windows that ``present`` rules out are left aside.
    """
    columns = ["key", "size", "n_windows", "reading", "at", "hash", "values"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for begin in range(0, len(batch), 200):
                out = []
                for text in batch["text"].iloc[begin:begin + 200]:
                    n_words = len(template(text)[0]) if sizes is None else 0
                    key = None
                    for size, reading, at, hashes, values in _text_windows(text, known, sizes or [min(n_words, WINDOW) or 1]):
                        if present is not None:
                            kept = present[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                            at, hashes = at[kept], hashes[kept]
                        if len(at):
                            key = key or hashlib.md5(text.encode("utf-8")).hexdigest()
                            out += [(key, size, n_words - size + 1, reading, i, h,
                                     [v for v in values[i:i + size] if v is not None])
                                    for i, h in zip(at.tolist(), hashes.astype(np.int64).tolist(), strict=True)]
                yield pd.DataFrame(out, columns=columns)

    return rows.mapInPandas(giving_back(run), "key string, size int, n_windows long, reading int, at long, hash long, "
                                 "values array<string>")


def find_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """(key, item_id, share): the MD5 of each text that holds an item, and the share of its windows found."""
    texts = items.select(F.col(item_id).alias("item_id"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    wanted = store(_windows(texts.select("text").distinct()), "benchmark-windows")
    # A fixed-size filter keeps nearly all other windows out of the join; the join itself is exact.
    present = np.zeros(1 << FILTER_BITS, dtype=bool)
    slots = wanted.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("slot")).distinct().toPandas()["slot"]
    present[slots.to_numpy(dtype=np.int64)] = True
    sizes = sorted({WINDOW, *(r["size"] for r in wanted.select("size").distinct().collect())})  # five at most
    found = _windows(docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")), sizes, present)
    pairs = F.zip_with("item_values", "values", lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    shared = F.col("reading").bitwiseAND(F.col("item_reading"))
    readings = F.filter(F.array(F.lit(AS_WORD), F.lit(AS_NAME)), lambda r: shared.bitwiseAND(r) != 0)
    lined_up = (found.select("key", "size", "reading", "at", "hash", "values")
                .join(wanted.select(F.col("key").alias("item_key"), "size", F.col("n_windows").alias("item_windows"),
                                    F.col("reading").alias("item_reading"), F.col("at").alias("item_at"), "hash",
                                    F.col("values").alias("item_values")), ["hash", "size"])
                .where((F.col("size") == WINDOW) | (F.col("values") == F.col("item_values")))
                .select("key", "item_key", "item_windows", (F.col("at") - F.col("item_at")).alias("shift"), "item_at",
                        pairs.alias("pairs"), F.explode(readings).alias("reading"))
                .groupBy("key", "item_key", "item_windows", "reading", "shift")
                .agg(F.collect_set("item_at").alias("covered"),
                     F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs")))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["a"])))
    shares = (lined_up.where(consistent)
              .select("key", "item_key", "item_windows", "reading", F.explode("covered").alias("at"))
              .distinct().groupBy("key", "item_key", "item_windows", "reading").count()
              .groupBy("key", "item_key").agg(F.max(F.col("count") / F.col("item_windows")).alias("share"))
              .where(F.col("share") >= SHARE))
    return (shares.join(texts.select(F.md5("text").alias("item_key"), "item_id"), "item_key")
            .select("key", "item_id", "share"))


def _with_key(docs: DataFrame, text_col: str, key: str) -> DataFrame:
    return docs.withColumn(key, F.md5(F.coalesce(F.col(text_col), F.lit(""))))


def contaminated_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row per document and item found in it: ``id_col``, item_id, share.

    Null and empty texts and items hold nothing and match nothing. Rows with a
    null or repeated id are judged by their own text.
    """
    found = find_items(docs, items, text_col)
    keyed = _with_key(docs.select(id_col, text_col), text_col, "key").select(id_col, "key")
    return keyed.join(found, "key").select(id_col, "item_id", "share").distinct()


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no item, with all their columns."""
    key = "_text_key"
    found = store(find_items(docs, items, text_col).select(F.col("key").alias(key)).distinct(), "benchmark-found")
    return _with_key(docs, text_col, key).join(found, key, "left_anti").select(*docs.columns)


def run_contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item."""
    return contaminated_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
