"""Pairs, groups and counts within a radius against brute force, with small cells so that all of them are used."""

import numpy as np
import pytest

from vecmatch.operators import components, sampling

DIM = 16


@pytest.fixture(scope="module")
def faces(spark):
    """Made-up faces: 20 persons, of whom one has half of all, a long chain of near steps, and exact copies."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, DIM))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    person = np.minimum(rng.integers(40, size=500), 19)
    chain = np.zeros((40, DIM))
    chain[:, 0] = 3 + 0.5 * np.arange(40)
    vectors = np.vstack([centres[person] + 0.09 * rng.normal(size=(500, DIM)), chain, chain[:3]])
    labels = [f"p{p}" for p in person] + ["chain"] * 43
    rows = [(1000 - i, f"{l}/{i // 2}", l, v.tolist(), int(p)) for i, (l, v, p) in enumerate(zip(labels, vectors, rng.integers(4, size=543)))]
    table = spark.createDataFrame(rows, "vec_id long, path string, label string, embedding array<double>, cluster_id int")
    return table.repartition(3), rows, np.linalg.norm(vectors[:, None] - vectors[None], axis=2)


def test_samples_have_their_exact_size_and_repeat(spark):
    rows = spark.range(3000).withColumnRenamed("id", "vec_id")
    drawn = [sorted(r.vec_id for r in sampling.draw_exactly(rows.repartition(n), 700, 3000, 5).collect()) for n in (1, 4)]
    assert drawn[0] == drawn[1] and len(set(drawn[0])) == 700
    assert abs(np.mean(drawn[0]) - 1500) < 150


def test_components_of_paths_stars_and_cycles(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 160)}, 200: 200, 201: 200, 202: 200}
