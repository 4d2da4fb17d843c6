"""Versioned outputs that are replaced atomically without deleting data.

Each write goes to a new numbered directory under the output path and is then committed with a marker file. Readers use
the latest committed version, so a rerun replaces the output atomically and a failed run leaves it unchanged.

For external tools, the ``_CURRENT`` text file under the output path contains the current version's directory name.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tablemill.sources import files

logger = logging.getLogger(__name__)

_MARKER = "_COMPLETE"
_POINTER = "_CURRENT"
_REPORT = "_report.json"
_VERSION_MARKER_PATTERN = re.compile(rf"(.*/version-(\d+)-\w+)/{_MARKER}")


def list_committed_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the committed versions under ``path`` as ``{number: directory}``, in ascending order."""
    marker_paths = files.glob_paths(
        spark, f"{files.escape_glob(path)}/version-*/{_MARKER}"
    )
    matches = filter(None, map(_VERSION_MARKER_PATTERN.fullmatch, marker_paths))
    return dict(sorted((int(match[2]), match[1]) for match in matches))


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version, or ``path`` itself if there is none."""
    versions = list_committed_versions(spark, path)
    return versions[max(versions)] if versions else path


@contextmanager
def new_version(
    spark: SparkSession,
    path: str,
    number: int | None = None,
    report: dict | None = None,
) -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block succeeds.

    An optional ``report`` of metrics is saved in it as ``_report.json``. Versions with an explicit ``number``, such as
    streaming micro-batches, are incremental, so they don't update the ``_CURRENT`` pointer.
    """
    version_number = (
        max(list_committed_versions(spark, path), default=0) + 1
        if number is None
        else number
    )
    version_name = f"version-{version_number:08d}-{uuid.uuid4().hex[:8]}"
    version_dir = f"{path}/{version_name}"
    yield version_dir
    if report is not None:
        files.write_json(spark, f"{version_dir}/{_REPORT}", report)
    files.write_bytes(spark, f"{version_dir}/{_MARKER}", b"")
    if number is None:
        files.write_bytes(
            spark, f"{path}/{_POINTER}", version_name.encode(), update=True
        )
    logger.info("Wrote %s", version_dir)
