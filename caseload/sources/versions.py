"""Atomic publishing of versioned outputs.

Overwriting a directory deletes the old data before the new data exists, so a job that fails midway loses both.
Instead, each run writes a new numbered directory under the output path and, as its final step, commits it to
the output's journal. Readers ignore directories that are not in the journal::

    exports/v00000001-5d41402a/                              superseded by the next full version
    exports/v00000002-7d793037/                              uncommitted (interrupted run)
    exports/v00000003-9e107d9d/                              current
    exports/_journal/published/v00000001-5d41402a.full
    exports/_journal/published/v00000003-9e107d9d.full

An entry ending in ``.increment`` adds to the preceding versions. This module never deletes data, so readers of
an older version are unaffected. Concurrent writers to the same output path are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from caseload.errors import MissingInputError, SplitOutput
from caseload.sources import files

_VERSION = re.compile(r"v(\d{8})-[0-9a-f]{8}")
_FULL, _INCREMENT = ".full", ".increment"


def journal_path(root: str) -> str:
    """Return the journal directory. It gets one small file per published version, so it can be read as a stream."""
    return f"{root}/_journal/published"


def _list_version_names(spark: SparkSession, root: str) -> list[str]:
    return [name for name in files.list_names(spark, root) if _VERSION.fullmatch(name)]


def is_versioned(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` contains any version directory, including an uncommitted one."""
    return bool(_list_version_names(spark, root))


def _list_live_entries(spark: SparkSession, root: str) -> list[str]:
    entries = [
        name
        for name in files.list_names(spark, journal_path(root))
        if name.endswith((_FULL, _INCREMENT))
    ]
    return entries[
        max(
            (index for index, name in enumerate(entries) if name.endswith(_FULL)),
            default=0,
        ) :
    ]


@contextmanager
def new_version(
    spark: SparkSession, root: str, *, incremental: bool = False
) -> Iterator[str]:
    """Yield the path of a new version directory, and publish it if the block exits without an exception."""
    existing_versions = _list_version_names(spark, root)
    version_number = (
        int(_VERSION.fullmatch(existing_versions[-1])[1]) + 1
        if existing_versions
        else 1
    )
    name = f"v{version_number:08d}-{uuid4().hex[:8]}"
    yield f"{root}/{name}"
    files.make_folder(spark, f"{root}/{name}")
    files.write_text(
        spark,
        f"{journal_path(root)}/{name}{_INCREMENT if incremental else _FULL}",
        f"{name}\n",
    )


def list_live_versions(spark: SparkSession, root: str) -> list[str]:
    """Return the directories of the latest full version and all later increments, oldest first."""
    return [
        f"{root}/{entry.partition('.')[0]}" for entry in _list_live_entries(spark, root)
    ]


def require_live_versions(spark: SparkSession, root: str) -> list[str]:
    """Like ``list_live_versions``, but raise ``MissingInputError`` if there are none."""
    live_versions = list_live_versions(spark, root)
    if not live_versions:
        raise MissingInputError(f"Nothing has been published at {root}")
    return live_versions


def list_superseded_versions(spark: SparkSession, root: str) -> list[str]:
    """Return the directories older than every live version, which a retention policy may delete."""
    live_versions = list_live_versions(spark, root)
    version_dirs = (f"{root}/{name}" for name in _list_version_names(spark, root))
    return [
        version_dir
        for version_dir in version_dirs
        if live_versions and version_dir < live_versions[0]
    ]


def find_current(spark: SparkSession, root: str) -> str | None:
    """Return the directory with the complete output, if any. This is ``root`` if other tools wrote directly to it.

    Raises ``SplitOutput`` if the output has increments, because no single directory contains all of it.
    """
    entries = _list_live_entries(spark, root)
    if entries and entries[-1].endswith(_INCREMENT):
        raise SplitOutput(f"{root} has increments, so no one folder holds all of it")
    if entries:
        return f"{root}/{entries[-1].removesuffix(_FULL)}"
    names = files.list_names(spark, root)
    has_unversioned_data = any(
        not _VERSION.fullmatch(name) and not name.startswith(("_", "."))
        for name in names
    )
    return root if has_unversioned_data else None


def require_current(spark: SparkSession, root: str) -> str:
    """Like ``find_current``, but raise ``MissingInputError`` if there is nothing to read."""
    current_dir = find_current(spark, root)
    if current_dir is None:
        raise MissingInputError(f"Nothing has been published at {root}")
    return current_dir
