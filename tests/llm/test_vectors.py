"""Near vectors against all pairs, on small made-up vectors."""

import numpy as np
import pytest

from skillpanel.llm import vectors


def made_up_vectors():
    """Random vectors, near and exact copies of some, a chain, and odd ones."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 64))
    near = [b + rng.normal(size=64) * s for b in base[:6] for s in (0.05, 0.1, 0.2, 0.3, 0.35)]
    dense = [base[0] + rng.normal(size=64) * 0.15 for _ in range(60)]
    rows = [*base, *near, *dense, base[3], base[3], base[4] * 2, -base[5]]
    rows = [[float(x) for x in r] for r in rows]
    return rows + [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [1.0, 0.0], [1.0, 0.1], [0.0, -1.0]]


def brute_force(rows):
    """Links and least linked row of each, from the cosine of all pairs."""
    usable = [r is not None and len(r) > 0 and all(x is not None and np.isfinite(x) for x in r) and any(r) for r in rows]
    near = {i: [] for i in range(len(rows))}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i != j and usable[i] and usable[j] and len(a) == len(b):
                if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= vectors.MIN_COSINE:
                    near[i].append(j)
    least = list(range(len(rows)))
    for _ in rows:
        least = [min([least[i], *(least[j] for j in near[i])]) for i in range(len(rows))]
    return [(i, len(near[i]), least[i]) for i in range(len(rows))]


@pytest.mark.parametrize("part", [vectors.PART, 20])
def test_near_vectors_are_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(vectors, "PART", part)
    rows = made_up_vectors()
    table = spark.createDataFrame([(i, r, 1, "x") for i, r in enumerate(rows)], "vec_id long, embedding array<double>, links int, cluster string")
    assert sorted(tuple(r) for r in vectors.near_vectors(table).collect()) == brute_force(rows)


def test_rows_without_key_and_empty_tables(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    assert found == {None: (0, None), 1: (1, 1), 2: (1, 1)}
    assert vectors.near_vectors(table.limit(0)).count() == 0


def pairs_with_cosine(cosine, n):
    """Made-up random vectors, and for each another one at just that cosine."""
    rng = np.random.default_rng(8)
    a, b = rng.normal(size=(2, n, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    return a, cosine * a + np.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1)[:, None]


def test_random_pairs_at_the_threshold_share_a_cell(spark):
    a, b = pairs_with_cosine(0.95, 3000)
    pairs = spark.createDataFrame([(x.tolist(), y.tolist()) for x, y in zip(a, b, strict=True)], "a array<double>, b array<double>")
    met = pairs.select(vectors.cells("a").alias("a"), vectors.cells("b").alias("b")).where("arrays_overlap(a, b)").count()
    assert met >= 0.98 * len(a)


def test_no_pair_at_the_threshold_is_lost(spark):
    n = 3000
    rows = [(i, x.tolist()) for i, x in enumerate(np.concatenate(pairs_with_cosine(0.95001, n)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.near_vectors(table).collect()
    assert sorted(tuple(r) for r in found) == [(i, 1, i % n) for i in range(2 * n)]
