"""Atomic publishing of immutable result versions.

Every write goes to a new numbered folder, which is committed by adding a marker file. Readers use
the latest committed folder, so they never see partial results, and a failed or cancelled job leaves
the previous version intact. Nothing is overwritten or deleted; retention is left to the operator.
"""

import json
import re
import uuid
from collections.abc import Iterator

from delaylens.storage.folders import Folder

PUBLISHED_MARKER = "_PUBLISHED.json"
_VERSION_PATTERN = re.compile(r"(\d{8})-[0-9a-f]{8}")


def list_versions(parent: Folder) -> list[str]:
    """List the names of all version folders, published or not, oldest first."""
    return [name for name in parent.names() if _VERSION_PATTERN.fullmatch(name)]


def new_version_name(parent: Folder) -> str:
    """Return the next version's folder name. A random suffix prevents collisions between concurrent writers."""
    latest_version = max(
        (int(name.partition("-")[0]) for name in list_versions(parent)), default=0
    )
    return f"{latest_version + 1:08d}-{uuid.uuid4().hex[:8]}"


def mark_published(version: Folder, metadata: dict) -> None:
    """Make a version visible to readers by writing ``metadata`` to its marker file."""
    version.create_text(PUBLISHED_MARKER, json.dumps(metadata))


def iter_published_versions(parent: Folder) -> Iterator[tuple[Folder, dict]]:
    """Yield each published version with its metadata, newest first."""
    for name in reversed(list_versions(parent)):
        version = parent / name
        if version.contains(PUBLISHED_MARKER):
            yield version, json.loads(version.read_text(PUBLISHED_MARKER))
