"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from fintally.llm import near_duplicates

SCHEMA = "doc_id long, text string, key string, bands int"


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows):
    root = {i: i for i, _ in rows}
    sets = [(i, shingles(t)) for i, t in rows]
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a == b or len(a & b) >= 0.8 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return root


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHARE_ROWS", 7)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = ["", None, "?!", "one two", "One, two!"]
    for _ in range(12):  # made-up texts with copies in which one word of 150 differs
        base = rng.choices(words, k=150)
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 20])):
            copy = list(base)
            copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    out = near_duplicates.near_duplicate_groups(
        spark.createDataFrame([(i, t, "k", 1) for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: r.group_id for r in out} == brute_groups(rows)


def varied_copies(rng, n, changes):
    """Copies made up for the test of one text of 200 words, each with some words changed."""
    base = [f"w{i}" for i in range(200)]
    texts = []
    for t in range(n):
        copy = list(base)
        for at in rng.sample(range(200), rng.choice(changes)):
            copy[at] = f"new{t}"
        texts.append(" ".join(copy))
    return texts


def assert_all_links_found(spark, texts):
    rows = list(enumerate(texts))
    out = near_duplicates.near_duplicate_groups(
        spark.createDataFrame([(i, t, "k", 1) for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: r.group_id for r in out} == brute_groups(rows)
    sets, links = [shingles(t) for t in texts], [0] * len(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
    found = {r.doc_id: r.n_links for r in out}
    assert all(found[i] <= n for i, n in enumerate(links))
    # Two texts with a similarity of 0.8 agree in none of the bands once in 400 times.
    assert sum(found.values()) >= 0.995 * sum(links) > 0


def test_all_links_among_hundreds_of_varied_copies(spark):
    assert_all_links_found(spark, varied_copies(random.Random(5), 300, [1, 2, 3, 4]))


def test_registers_agree_with_the_probability_jaccard():
    rng = np.random.default_rng(1)
    agree = []
    for _ in range(60):
        values = rng.integers(0, 2**63, 300).astype(np.uint64)
        ones = np.ones(200)
        a, b = near_duplicates.prob_min_hash([values[:200], values[100:]], [ones, ones])
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - 1 / 3) < 0.03


def test_odd_rows_and_empty_table(spark):
    rows = [(None, "a b c d e f", "k", 1), (None, None, "k", 1), (4, "a b c d e f", "k", 1), (4, "", "k", 1)]
    out = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.group_id, r.group_size) for r in out.collect()) == [(4, 2)] * 4
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_all_links_across_the_shares_of_a_large_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHARE_ROWS", 40)
    assert_all_links_found(spark, varied_copies(random.Random(6), 250, [2]))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    first, second, third, fourth = ("a b c d e f", "g h i j k l", "m n o p q r", "s t u v w x")
    rows = [(None, first), (None, second), (None, second), (4, third), (4, fourth), (5, third), (3, "S t u v w x!")]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], SCHEMA)
    kept = near_duplicates.one_of_each_group(docs).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [
        ("S t u v w x!", 3), (first, None), (second, None), (third, 4)]


def test_filter_keeps_every_wanted_key(spark):
    rows = spark.range(5000).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("key"), "id")
    keys = rows.where("id % 7 = 0").select("key")
    out = near_duplicates._with_keys(rows, keys)
    assert sorted(r.id for r in out.collect()) == list(range(0, 5000, 7))
    assert near_duplicates._with_keys(rows, keys.limit(0)).count() == 0
