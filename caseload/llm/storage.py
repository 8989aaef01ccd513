"""Access shared storage from Python tasks, where the Hadoop FileSystem API is unavailable."""

from __future__ import annotations

import re

from pyarrow import fs


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
