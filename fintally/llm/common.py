"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fintally.session import new_run_dir

CHUNK_BYTES = 1 << 23
KNOWN_PIECES = 600_000
KNOWN_BYTES = 1 << 26
PIECES_AT_ONCE = 20_000
WORDS_IN_TEXT = 1000
# White space outside ASCII, as the number that its UTF-8 bytes make.
WHITE = [int.from_bytes(chr(c).encode(), "big") for c in range(0x80, 0x3001) if chr(c).isspace()]


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back: work is done once and survives lost executors."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_text(file_name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer (a few MB), to be sent along with the tasks that use it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()


def giving_back(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, after which freed memory goes back to the system.

    Python workers outlive their tasks and would hold it beside the stages that follow.
    """
    def wrapped(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return wrapped


def piece_starts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which bytes of joined UTF-8 texts, each beginning at one of ``starts``, begin a piece.

    A piece begins at a space or line break that no white space follows, after such a
    line break, and at punctuation after an ASCII letter or digit. No token lies across
    such a place.
    """
    before, after = text[:-1], text[1:]
    line = before == 10
    gap = ((before == 32) | line) & (after > 32)
    gap[starts[(starts > 0) & (starts < len(text))] - 1] = False  # a text's last byte is followed by nothing
    wide = np.flatnonzero(gap & (after > 127))
    code = np.zeros(len(wide), dtype=np.int64)
    for k in (1, 2, 3):
        code = code << 8 | text[np.minimum(wide + k, len(text) - 1)]
    gap[wide[np.isin(code, WHITE) | np.isin(code >> 8, WHITE)]] = False
    letter = before | 32
    word = ((letter >= 97) & (letter <= 122)) | ((before >= 48) & (before <= 57))
    mark = np.zeros(256, dtype=bool)
    mark[list(b".,;:!?")] = True
    begins = np.zeros(len(text), dtype=bool)
    begins[:-1] = gap
    begins[1:] |= (gap & line) | (word & mark[after])
    return begins


class TextEncoder:
    """Token ids of whole texts, without special tokens added.

    Texts are cut into words where no token can lie across the cut, and each different
    word is encoded once. Cutting, looking up and joining work on whole columns, so that
    only new words cost time in Python.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.ends = np.array([], dtype="<u4"), np.zeros(1, dtype=np.int64)

    def _encode_apart(self, pieces: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of successive pieces and how many belong to each."""
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            for encoded in self.tokenizer.encode_batch_fast(pieces[at:at + PIECES_AT_ONCE], add_special_tokens=False):
                yield encoded.ids, [len(encoded)]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The same for words of letters behind a space, many in one text, which takes less time.

        Each id names its pre-token, which is its word unless the tokenizer divides words further.
        """
        for at in range(0, len(words), WORDS_IN_TEXT):
            some = words[at:at + WORDS_IN_TEXT]
            encoded = self.tokenizer.encode("".join(some), add_special_tokens=False)
            sizes = np.bincount(encoded.word_ids)
            if len(sizes) == len(some):
                yield encoded.ids, sizes.tolist()
            else:
                yield from self._encode_apart(some)

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """The place of each of some different pieces among the known ones, to which new ones are added."""
        if len(self.known) > KNOWN_PIECES or self.known.nbytes > KNOWN_BYTES:
            self._forget()
        places = pc.index_in(pieces, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        unseen = np.flatnonzero(places < 0)
        word = pc.match_substring_regex(pieces, r"^ \p{L}+$").to_numpy(zero_copy_only=False)[unseen]
        unseen = np.concatenate([unseen[word], unseen[~word]])
        places[unseen] = len(self.known) + np.arange(len(unseen))
        new, words = pieces.take(pa.array(unseen)), int(word.sum())
        ids, sizes = array("I"), array("q")
        for some, lengths in chain(self._encode_words(new[:words].to_pylist()),
                                   self._encode_apart(new[words:].to_pylist())):
            ids.extend(some)
            sizes.extend(lengths)
        self.known = pa.concat_arrays([self.known, new])
        self.ids = np.concatenate([self.ids, np.frombuffer(ids, "<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.frombuffer(sizes, np.int64))])
        return places

    def encode(self, texts: pa.LargeStringArray) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        A text with the string of a special token is encoded whole, since white space before it stays together.
        """
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        text, ends = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]
        if not len(text):
            return [b""] * len(texts)
        begins = piece_starts(text, ends[:-1])
        for special in self.special:
            for at in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
                begins[ends[at]:ends[at + 1]] = False
        begins[ends[:-1][ends[:-1] < len(text)]] = True
        cuts = np.append(np.flatnonzero(begins), len(text))
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(text))
        pieces = pieces.dictionary_encode()
        places = self._learn(pieces.dictionary)[pieces.indices.to_numpy()]
        found = pa.LargeListArray.from_arrays(self.ends, self.ids).take(pa.array(places))
        ids = found.flatten().to_numpy().tobytes()
        upto = 4 * found.offsets.to_numpy()[np.searchsorted(cuts, ends)]
        return [ids[first:last] for first, last in pairwise(upto.tolist())]

    def encode_column(self, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
        """The first row and the ids of one slice after another, each of about ``chunk_bytes`` of text.

        Smaller slices take less memory and more time.
        """
        texts, first = texts.cast(pa.large_string()), 0
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        while first < len(texts):
            size = chunk_bytes + (ends[first - 1] if first else 0)
            last = max(first + 1, int(np.searchsorted(ends, size, side="right")))
            yield first, self.encode(texts.slice(first, last - first))
            first = last


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that each begins with the words of those before it."""
    return TextEncoder(definition)


def crc32_of_ids(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4").tobytes())


class WordHashes(dict):
    """64-bit hashes of words, each computed once per task."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; a shorter text is a single run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - size + 1 + k]
    return mix(total)
