"""Photo files: the stub format, folder scans, photo-level matching and text rankings."""

import struct

import numpy as np
import pytest


def fvx(width, faces, filler=b"", cut=None):
    body = b"FVX1" + struct.pack("<HH", width, len(faces)) + np.asarray(faces, dtype="<f4").tobytes() + filler
    return body if cut is None else body[:cut]


def test_attach_clusters(spark):
    from vecmatch.operators.ivf import attach_clusters

    items = spark.createDataFrame([(1, "a_1.jpg"), (2, "b_1.jpg"), (3, "c_1.jpg")], "vec_id bigint, path string")
    members = spark.createDataFrame([(1, 4), (2, 9), (2, 9)], "vec_id bigint, cluster_id int")
    got = sorted((r.path, r.cluster_id) for r in attach_clusters(items, members).collect())
    assert got == [("a_1.jpg", 4), ("b_1.jpg", 9)]


def _decode_all(folder, root, width=None):
    """Plain-Python reading of every image file below ``root`` in the photo table."""
    import pyarrow.parquet as pq

    faces = {}
    table = pq.read_table(f"{folder}/photo_files.parquet").to_pylist()
    for row in table:
        path, content = row["path"], row["content"]
        name = path.rsplit("/", 1)[-1]
        ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
        if not path.startswith(root) or name.startswith(("_", ".")) or ext not in ("jpg", "jpeg", "png"):
            continue
        if len(content) < 8 or content[:4] != b"FVX1":
            continue
        w, f = struct.unpack("<HH", content[4:8])
        if len(content) < 8 + 4 * w * f or (width is not None and f > 0 and w != width):
            continue
        vals = np.frombuffer(content, dtype="<f4", count=w * f, offset=8).astype(float)
        for i in range(f):
            faces[(path, i)] = vals[i * w:(i + 1) * w]
    return faces
