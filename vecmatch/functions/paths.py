"""Column expressions over photo paths: file names, person labels, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A photo file name is "<label>_<n>.<extension>"; the label is everything
# before the final underscore-digits-dot-extension ending.
LABELLED_NAME = r"(?s)^(.*)_[0-9]+\.[^.]+$"
# Image extensions that photo scans accept, compared case-insensitively.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    """The last segment of a path (text after the final '/')."""
    return F.regexp_extract(_col(path), r"(?s)([^/]*)$", 1)


def extension(path) -> Column:
    """Lower-cased text after the last '.' of the file name, or '' if there is none."""
    name = file_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def photo_label(path) -> Column:
    """Person label taken from the file name, or NULL when the name does not end in '_<digits>.<ext>'."""
    name = file_name(path)
    return F.when(name.rlike(LABELLED_NAME), F.regexp_extract(name, LABELLED_NAME, 1))


def is_image_name(path) -> Column:
    """True for names that start with neither '_' nor '.' and carry an image extension."""
    name = file_name(path)
    return (
        ~name.startswith("_")
        & ~name.startswith(".")
        & extension(path).isin(*IMAGE_EXTENSIONS)
    )


def under_root(path, root: str) -> Column:
    """True when ``path`` lies below the folder ``root`` (compared as plain text)."""
    root = root if root.endswith("/") else root + "/"
    return F.startswith(_col(path), F.lit(root))


def relative_key(path, root: str) -> Column:
    """'<root folder name>/<path below root>', the short key of a photo."""
    root = root if root.endswith("/") else root + "/"
    folder = root.rstrip("/").rsplit("/", 1)[-1]
    return F.concat(F.lit(folder + "/"), F.substring(_col(path), len(root) + 1, 1 << 30))
