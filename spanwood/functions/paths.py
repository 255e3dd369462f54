"""Column expressions for a row's input file path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_segment(level: int) -> Column:
    """Return the path segment at ``level``: 1 is the first below the root, -1 is the file name."""
    path = F.col("_metadata.file_path")
    if level > 0:
        relative_path = F.regexp_replace(path, "^[^/]*(//[^/]*)?/", "")
        segment = F.substring_index(
            F.substring_index(relative_path, "/", level), "/", -1
        )
    else:
        segment = F.substring_index(F.substring_index(path, "/", level), "/", 1)
    # File paths are URIs, where "+" is literal. Escape it so that it is not decoded as a space.
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
