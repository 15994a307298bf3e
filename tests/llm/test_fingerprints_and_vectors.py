"""SimHash components, whitening and clusters against brute force."""

import hashlib
from decimal import Decimal

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fintally.llm import clusters, simhash, whitening

NAN, INF = float("nan"), float("inf")


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    size = min(3, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(len(words) - size + 1 if size else 0)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values):
    """The smallest place that each fingerprint reaches."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 3 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_components_of_texts(spark):
    base = " ".join(f"word{i % 97}x{i * i % 89}" for i in range(900))
    # Texts made up for the test: near copies, odd white space, other scripts, none at all.
    texts = [base, base + " end", base.upper(), "One two", "one\ttwo\x0b", "É é Straße", None, "", " \n ",
             "no break one", "漢字 🙂 x y", *[f"{base} and {i}" for i in range(20)], "long " * 200_000, "one two"]
    rows = [(100 - i, t, "clash") for i, t in enumerate(texts)] + [(None, base, "no id"), (None, "only this", "no id")]
    out = simhash.simhash_components(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    prints = [plain_fingerprint(r[1]) for r in rows]
    root, ids = plain_components(prints), [r[0] for r in rows]
    least = {r: min((i for i, other in zip(ids, root, strict=True) if other == r and i is not None), default=None)
             for r in root}
    want = [(i, f"{p:016x}", least[r]) for i, p, r in zip(ids, prints, root, strict=True)]
    assert sorted(map(tuple, out), key=str) == sorted(want, key=str)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_components(empty).count() == 0


@pytest.mark.parametrize("tiles", [1, 10, 80])
def test_no_link_between_tiles_is_lost(spark, monkeypatch, tiles):
    rng = np.random.default_rng(tiles)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    values = set(centres.tolist()) | {0, (1 << 64) - 1}
    for centre in centres[:30].tolist():
        for _ in range(12):
            for bit in rng.integers(0, 64, rng.integers(1, 4)).tolist():
                centre ^= 1 << bit
            values.add(centre)
    values = sorted(values)
    monkeypatch.setattr(simhash, "TILES", tiles)
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.linked_prints(spark.createDataFrame([(v,) for v in signed], "print long")).collect()
    place = {v: i for i, v in enumerate(signed)}
    root = list(range(len(values)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(place[a]), top(place[b])))
        root[b] = a
    assert [top(i) for i in range(len(values))] == plain_components(values)


def test_distant_tiles_are_skipped():
    counts = np.array([[0, 0, 0, 0], [16, 16, 16, 16], [16, 16, 16, 13], [16, 16, 14, 14]])
    first, spread, pairs = simhash.plan_tiles(counts, np.array([1, 9, 1, 1]), 4)
    assert spread.tolist() == [1, 3, 1, 1]
    assert not any(first[0] in pair and len(set(pair)) > 1 for pair in pairs.tolist())
    together = {tuple(p) for p in pairs.tolist()}
    assert tuple(sorted((first[1] + 2, first[2]))) in together


def vectors(spark, data):
    rows = [(i, [float(x) for x in v], "clash") for i, v in enumerate(data)]
    size = len(data[0]) if len(data) else 3
    # Unusable vectors made up for the test.
    rows += [(1000, None, "x"), (1001, [None] * size, "x"), (1002, [NAN] * size, "x"), (1003, [INF] * size, "x"),
             (1004, [], "x"), (1005, [1.0], "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, point string")


@pytest.mark.parametrize("size", [6, 48])
def test_whitening_equals_an_eigendecomposition(spark, size):
    rng = np.random.default_rng(size)
    data = rng.standard_normal((400, size)) @ (rng.standard_normal((size, size)) * np.linspace(0.2, 3, size))
    data = np.concatenate([data, data[:50]])
    out = whitening.whitened_vectors(vectors(spark, data), 5).toPandas()
    x = np.floor(64 * data).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    white = (x - sums / n) @ directions / np.sqrt(values)
    assert len(out) == 5 * len(data) and set(out["n"]) == {n}
    assert out["identity_error"].iloc[0] < 1e-9
    for component, rows in out.groupby("component"):
        rows = rows.sort_values("vec_id")
        want = white[:, component - 1]
        sign = np.sign(rows["whitened"].to_numpy() @ want)
        assert np.allclose(sign * rows["whitened"], want, atol=1e-9)
        assert np.allclose(rows["explained"], values[component - 1] / np.trace(np.cov(fit.T, bias=True)))
        assert rows["deviation"].tolist() == [Decimal(int(((n * v - sums) ** 2).sum())) for v in x]


def test_whitening_without_variation(spark):
    assert whitening.whitened_vectors(vectors(spark, [])).count() == 0
    assert whitening.whitened_vectors(vectors(spark, [[1, 2, 3]] * 4)).count() == 0
    flat = whitening.whitened_vectors(vectors(spark, [[1, 2, 3], [2, 4, 3], [4, 8, 3]])).toPandas()
    assert set(flat["component"]) == {1} and len(flat) == 3
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert whitening.whitened_vectors(empty).count() == 0


def plain_clusters(ids, data, seed, k, rounds):
    x = np.floor(1024 * data).astype(int).tolist()
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), x[i]))
    centres = [x[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        own = [nearest(v)[1] for v in x]
        for j in range(len(centres)):
            members = [v for v, o in zip(x, own, strict=True) if o == j]
            if members:
                centres[j] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return [nearest(v) for v in x], centres


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    data = np.concatenate([rng.standard_normal((60, 4)) + 3 * rng.integers(-2, 3, 4), np.zeros((9, 4)), -np.ones((9, 4))])
    clustered, centres = clusters.cluster_vectors(vectors(spark, data), 4, seed=3, clusters=5, rounds=4)
    rows = sorted(clusters.with_inertia(clustered, centres).collect(), key=lambda r: r.vec_id)
    want, plain = plain_clusters(range(len(data)), data, 3, 5, 4)
    assert centres == plain
    assert [(r.distance, r.cluster) for r in rows] == want
    for r in rows:
        assert r.inertia == sum(d for d, _ in want)
        assert r.cluster_inertia == sum(d for d, c in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, plain[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors_to_cluster(spark):
    none, centres = clusters.cluster_vectors(vectors(spark, []), 3, seed=3)
    assert clusters.with_inertia(none, centres).count() == 0
    two, centres = clusters.cluster_vectors(vectors(spark, [[1, 2, 3], [1, 2, 3]]), 3, seed=3)
    assert [(r.cluster, r.distance) for r in two.collect()] == [(0, 0), (0, 0)] and len(centres) == 2
