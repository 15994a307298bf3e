"""Token counts, packing and token files against the tokenizer library."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fintally.llm import common, packing, token_counts, token_files
from fintally.llm.common import tokenizer_text
from fintally.session import new_run_dir

# Texts made up for the test.
TEXTS = ["", None, "It's 12345 apples,  and\n\n\tpears   ", "aaaaaaaaaaaaaaaaaaaaa aaaa", "é漢字🙂 naïve ñandú",
         "before<|endoftext|>after <|endoftext|>", " " * 50, "word " * 3000, "It's", "It's", "x" * 5000]
SCHEMA = "doc_id long, text string, length long, part string, rank int"


def documents(spark):
    rows = [(i, t, 1, "p", 2) for i, t in enumerate(TEXTS)] + [(None, "no id", 1, "p", 2), (3, "again", 1, "p", 2)]
    return spark.createDataFrame(rows, SCHEMA)


def expected(name, end_id=None):
    tokenizer = Tokenizer.from_str(tokenizer_text(name))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    return [i + [end_id] for i in ids] if end_id is not None else ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts_equal_the_library(spark):
    out = token_counts.count_tokens(documents(spark), tokenizer_text("byte_bpe_50k.json")).collect()
    assert len(out) == len(TEXTS) + 2
    rows = {(r.doc_id, r.n_bytes): r for r in out}
    for i, (text, ids) in enumerate(zip(TEXTS, expected("byte_bpe_50k.json"), strict=True)):
        row = rows[(i, len((text or "").encode()))]
        assert (row.n_tokens, row.over_limit) == (len(ids), len(ids) > 512)


def test_counts_keep_long_ids_beside_null_ids_and_take_long_words(spark):
    word = "".join(chr(97 + i * i % 23) for i in range(40_000))
    rows = [(None, "no id"), (9007199254740993, "one id"), (2, word)]
    out = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1),
                                    tokenizer_text("byte_bpe_50k.json")).collect()
    tokenizer = Tokenizer.from_str(tokenizer_text("byte_bpe_50k.json"))
    assert {r.doc_id: r.n_tokens for r in out} == {i: len(tokenizer.encode(t).ids) for i, t in rows}


def test_counts_of_sample_documents(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    got = {r.doc_id: r.n_tokens for r in
           token_counts.count_tokens(docs, tokenizer_text("byte_bpe_50k.json")).collect()}
    tokenizer = Tokenizer.from_str(tokenizer_text("byte_bpe_50k.json"))
    assert got == {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
                   for r in docs.collect()}


def test_packing_places_every_token_once(spark):
    out = packing.pack_documents(documents(spark), tokenizer_text("byte_bpe_50k.json"), capacity=64).toPandas()
    for i, ids in enumerate(expected("byte_bpe_50k.json", 1)):
        if i == 3:
            continue  # this id is repeated
        pieces = out[out.doc_id == i].sort_values("start")
        at = 0
        for p in pieces.itertuples():
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), crc(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids)
    for _, sequence in out.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 64


@pytest.mark.parametrize("seed", range(20))
def test_histogram_is_packed_whole(seed):
    rng = np.random.default_rng(seed)
    histogram = {int(k): int(rng.integers(1, 300)) for k in rng.integers(1, 101, 40)}
    patterns = packing.pack_histogram(histogram, 100)
    placed = dict.fromkeys(histogram, 0)
    for pattern, packs in patterns:
        assert sum(k * n for k, n in pattern) <= 100
        for k, n in pattern:
            placed[k] += n * packs
    assert placed == histogram


def test_files_return_what_was_written(spark):
    folder = new_run_dir(spark, "test-token-files")
    token_files.write_token_files(documents(spark), tokenizer_text("word_bpe_49k.json"), folder)
    out = token_files.read_token_files(spark, folder).collect()
    rows = sorted(out, key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    start = 0
    for r in rows:
        assert r.start == start
        start += r.n_tokens
    found = {(r.doc_id, r.n_tokens, r.ids_crc32) for r in rows}
    for i, ids in enumerate(expected("word_bpe_49k.json", 2)):
        assert (i, len(ids), crc(ids)) in found


def test_decoding_starts_at_any_checkpoint():
    rng = np.random.default_rng(5)
    ids = np.minimum(rng.geometric(0.01, 200_001), 3000).astype("<u4")
    coder = token_files.Coder(token_files.scaled_frequencies(np.bincount(ids)))
    payload = coder.encode([200_000, 1], ids)
    assert len(payload) < ids.nbytes / 3
    assert np.array_equal(coder.decode(payload)[1], ids)
    step = token_files.CHECKPOINT_STEPS * token_files.LANES
    assert np.array_equal(coder.decode(payload, 1, 2)[1], ids[step:2 * step])
    assert np.array_equal(coder.decode(payload, 2)[1], ids[2 * step:])
    with pytest.raises(ValueError):
        coder.decode(payload[:-1] + bytes([payload[-1] ^ 1]))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, tokenizer_text("byte_bpe_50k.json")).count() == 0
    assert token_counts.count_tokens(empty, tokenizer_text("byte_bpe_50k.json")).count() == 0
    folder = new_run_dir(spark, "test-token-files")
    token_files.write_token_files(empty, tokenizer_text("word_bpe_49k.json"), folder)
    assert token_files.read_token_files(spark, folder).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name, monkeypatch):
    rng = np.random.default_rng(1)
    # Texts made up for the test: odd runs of white space, special strings, marks and contractions.
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\x1c", "\u2028", "it's", "'s", "<|endoftext|>", "<|startoftext|>", "\u0301", "e", "É",
             "ΣΑΣ", "12", "漢字", "🙂", "...", "Word", "\r\n", "\x85", "İ", ",", "!?", "_", "a", "²", "-", "'", ";b", "\nA"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 40))) for _ in range(20_000)] + TEXTS[:1] + TEXTS[2:]
    tokenizer = Tokenizer.from_str(tokenizer_text(name))
    monkeypatch.setattr(common, "KNOWN_PIECES", 2000)
    encoder = common.TextEncoder(tokenizer_text(name))
    got = [ids for _, some in encoder.encode_column(pa.array(texts)) for ids in some]
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_large_ids_beside_a_null_id_stay_exact(spark):
    rows = spark.createDataFrame([(9007199254740993, "a"), (None, "b"), (9007199254740995, "c")], "doc_id long, text string")
    folder = new_run_dir(spark, "test-token-files")
    token_files.write_token_files(rows.coalesce(1), tokenizer_text("word_bpe_49k.json"), folder)
    want = {9007199254740993, None, 9007199254740995}
    assert {r.doc_id for r in token_files.read_token_files(spark, folder).collect()} == want
    assert {r.doc_id for r in packing.pack_documents(rows.coalesce(1), tokenizer_text("byte_bpe_50k.json")).collect()} == want


def test_a_block_is_decoded_from_its_middle_with_the_folder_alone(spark):
    text = " ".join(f"word{i % 997}" for i in range(60_000))
    folder = new_run_dir(spark, "test-token-files")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_text("word_bpe_49k.json"), folder)
    coder = token_files.Coder(token_files.stored_frequencies(spark, folder))
    payload = bytes(spark.read.parquet(f"{folder}/blocks").first().payload)
    ids = Tokenizer.from_str(tokenizer_text("word_bpe_49k.json")).encode(text, add_special_tokens=False).ids
    step = token_files.CHECKPOINT_STEPS * token_files.LANES
    assert len(ids) > 2 * step
    assert coder.decode(payload, 1, 2)[1].tolist() == ids[step:2 * step]


def test_ids_are_stored_as_narrow_as_the_vocabulary_allows(spark):
    definition = tokenizer_text("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string")
    text = Tokenizer.from_str(definition).encode("two words", add_special_tokens=False).ids
    for end_id, size in ((2, 2), (70_000, 4)):
        dtype = token_files.id_type(definition, end_id)
        stored = {r.id: len(r.ids) for r in token_files.tokenize(docs, definition, end_id, dtype=dtype).collect()}
        assert stored == {1: size * (len(text) + 1), 2: size}
        folder = new_run_dir(spark, "test-token-files")
        token_files.write_token_files(docs, definition, folder, end_id)
        found = {r.doc_id: r.ids_crc32 for r in token_files.read_token_files(spark, folder).collect()}
        assert found == {1: crc([*text, end_id]), 2: crc([end_id])}


def test_new_words_are_encoded_together():
    definition = tokenizer_text("word_bpe_49k.json")
    encoder, given = common.TextEncoder(definition), []
    tokenizer = encoder.tokenizer

    class Counting:
        def encode(self, text, **options):
            given.append(text)
            return tokenizer.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    letters = "abcdefghijklmno"
    text = "".join(f" {a}{b}{c}" for a in letters for b in letters for c in letters)
    (_, (ids,)), = encoder.encode_column(pa.array([text]))
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(given) < 10  # of 3,375 different words


def test_words_that_the_tokenizer_divides_further_keep_their_ids():
    from tokenizers import Regex, pre_tokenizers

    tokenizer = Tokenizer.from_str(tokenizer_text("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex("(?<=[a-z])(?=[A-Z])"), "isolated"), tokenizer.pre_tokenizer])
    texts = [" camelCase and plainWords here", " more camelCase"]
    (_, got), = common.TextEncoder(tokenizer.to_str()).encode_column(pa.array(texts))
    want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want


def test_later_tasks_begin_with_the_words_of_earlier_ones():
    definition = tokenizer_text("word_bpe_49k.json")
    list(common.text_encoder(definition).encode_column(pa.array(["some words"])))
    assert len(common.text_encoder(definition).known) >= 2
