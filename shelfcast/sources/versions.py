"""Atomic, versioned commits for tables and models.

Spark's overwrite mode empties a folder before it writes, so a failed job loses the old data.
Instead, each write goes to its own folder and is then committed by a numbered JSON manifest::

    <root>/data/write_id=<unique name>/
    <root>/versions/00000001.json

Readers use the highest version. Only one writer at a time is supported. Nothing is ever deleted.
"""

import uuid
from typing import Any

from shelfcast.sources.folders import Folder

# Data folders use Hive-style partition names so that Spark can read multiple writes in one scan.
WRITE_ID = "write_id"


class Versions:
    """The commit log of a table or model stored under a root folder."""

    def __init__(self, root: Folder) -> None:
        self.root = root
        self._log = root / "versions"
        self._seen = 0

    def latest(self) -> int:
        """Return the latest version, or 0 if there is none. Cached to avoid relisting the log."""
        if not self._seen:
            self._seen = max(
                (int(name[:-5]) for name in self._log.names("*.json")), default=0
            )
        while (self._log / f"{self._seen + 1:08d}.json").exists():
            self._seen += 1
        return self._seen

    def read(self, version: int) -> dict[str, Any]:
        """Read the manifest of the given version."""
        return self._log.read_json(f"{version:08d}.json")

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit a version. Fails if another writer has already committed that version."""
        self._log.write_json(f"{version:08d}.json", manifest)

    def new_data_name(self) -> str:
        """Generate a data folder name that is unique across committed and uncommitted writes."""
        return f"{WRITE_ID}={uuid.uuid4().hex}"

    def data_path(self, name: str) -> str:
        """Return the path of the named data folder."""
        return f"{self.root.path}/data/{name}"

    def data_names(self) -> list[str]:
        """List the names of all data folders, including uncommitted ones."""
        return (self.root / "data").names()
