"""Jobs that start from photo files or random centroids, compared with plain NumPy."""

import numpy as np
import pytest

from support import data_dir
from vecmatch.plans import clustering, common

SMALL = "sf0.001"


def distances(a, b):
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2))


def lloyd(X, C, limit=100):
    """Centroids once no vector changes its cluster, and the clusters."""
    label = None
    for _ in range(limit + 1):
        last, label = label, distances(X, C).argmin(axis=1)
        if last is not None and (label == last).all():
            break
        C = np.array([X[label == i].mean(axis=0) if (label == i).any() else C[i] for i in range(len(C))])
    return C, label


def test_seeded_fit_matches_numpy(spark):
    rows = common.gallery(spark, data_dir(SMALL)).select("vec_id", "embedding").toPandas().set_index("vec_id")
    X = np.stack(rows["embedding"].to_numpy()).astype(float)
    found = clustering.kmeans_seeded_fit(spark, data_dir(SMALL)).toPandas().sort_values("cluster_id")
    assert found["seed_vec_id"].is_unique
    C, label = lloyd(X, np.stack(rows.loc[found["seed_vec_id"], "embedding"].to_numpy()).astype(float))
    assert np.allclose(np.stack(found["centroid"].to_numpy()), C)
    assert list(found["size"]) == list(np.bincount(label, minlength=10))
    assert np.allclose(found["cost"], ((X - C[label]) ** 2).sum())
    fixed, label = lloyd(X, np.stack(rows.sort_index()["embedding"].to_numpy()[:10]).astype(float))
    order = rows.index
    assert np.allclose(found["fixed_cost"], (distances(X, fixed).min(axis=1) ** 2).sum())
    named = clustering.photo_face_clusters(spark, data_dir(SMALL)).toPandas().set_index("vec_id")
    assert list(named.loc[order, "cluster_id"] - 1) == list(distances(X, fixed).argmin(axis=1))
