"""Extract components of a request path. Paths are not URL-decoded, case-folded or resolved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_query_string(path: Column | str) -> Column:
    return F.substring_index(path, "?", 1)


def top_level_directory(path: Column | str) -> Column:
    """Return the top-level directory, such as ``/docs/``, or null if the path has none."""
    return F.regexp_substr(path, F.lit(r"^/[^/?]*/"))


def directory(path: Column | str) -> Column:
    """Return the path up to and including the last slash before the query string."""
    base_path = strip_query_string(path)
    return F.left(
        base_path, F.length(base_path) - F.length(F.substring_index(base_path, "/", -1))
    )


def directory_depth(folder: Column | str) -> Column:
    """Return the nesting depth: 0 for ``/``, 1 for ``/a/`` and so on."""
    return F.length(folder) - F.length(F.replace(folder, F.lit("/"))) - 1


def ancestor_directories(folder: Column | str) -> Column:
    """Return the directory and its ancestors, root first: ``/a/b/`` gives ``["/", "/a/", "/a/b/"]``."""
    return F.transform(
        F.sequence(F.lit(1), directory_depth(folder) + 1),
        lambda slash_count: F.concat(
            F.call_function("substring_index", folder, F.lit("/"), slash_count),
            F.lit("/"),
        ),
    )
