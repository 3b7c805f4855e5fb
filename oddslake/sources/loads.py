"""Track the committed folders that make up a table.

Each write is a plain Parquet folder, `load=N`, that is committed by its success marker. The marker is empty unless
the write supersedes earlier ones, in which case it holds a manifest of the active folders and older markers need not
be read. A compaction of loads up to N is written to `compacted=N.K`, so it never takes a load number from a job that
is appending concurrently.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from oddslake.sources.files import Folder

# Placeholder in a table's folder list for adopted rows, which live outside the store and count as load 0.
ADOPTED = "adopted"

_SUCCESS_MARKER = "_SUCCESS"


class TableLayout(NamedTuple):
    """A table's active folders as of `last_load`. `replaced_at` is the load of the latest full overwrite, or 0."""

    folders: list[str]
    last_load: int = 0
    replaced_at: int = 0

    @property
    def own_folders(self) -> list[str]:
        """The folders inside the store, excluding the `ADOPTED` placeholder."""
        return [folder for folder in self.folders if folder != ADOPTED]


def place_of(folder: str) -> tuple[int, int]:
    """Parse a folder name into the highest load it can contain and its compaction number (0 for a plain load)."""
    match = re.match(r"(?:load|compacted)=(\d+)(?:\.(\d+))?", folder)
    if not match:
        raise ValueError(
            f"{folder} lies in a table's folder, but is neither a load nor a compaction."
        )
    return int(match[1]), int(match[2] or 0)


class LoadFolders:
    """Manages one table's load and compaction folders. Paths are relative to the table root."""

    def __init__(self, store_folder: Folder, table: str) -> None:
        self._store_folder = store_folder
        self._table = table
        self._marks: dict[str, str] = {}

    def layout(self) -> TableLayout:
        """Return the current layout: the latest manifest plus any loads committed after it."""
        base_layout = TableLayout([ADOPTED])
        appended_folders = []
        for folder in reversed(self._listed()):
            if marker := self._mark(folder):
                base_layout = TableLayout(**json.loads(marker))
                break
            if marker is not None:
                appended_folders.append(folder)
        last_load = (
            place_of(appended_folders[0])[0]
            if appended_folders
            else base_layout.last_load
        )
        return TableLayout(
            base_layout.folders + appended_folders[::-1],
            last_load,
            base_layout.replaced_at,
        )

    def next_load(self) -> int:
        """Return the next load number, accounting for both committed and uncommitted writes."""
        return max(map(place_of, self._listed()), default=(0, 0))[0] + 1

    def next_compaction(self, last_load: int) -> str:
        """Return an unused folder name for a compaction of the loads up to `last_load`."""
        previous_attempts = [
            attempt
            for load, attempt in map(place_of, self._listed())
            if load == last_load
        ]
        return f"compacted={last_load}.{max(previous_attempts, default=0) + 1}"

    def complete(self, folder: str, layout: TableLayout | None = None) -> None:
        """Commit a folder by writing its success marker, either as an append or as part of a new `layout`."""
        self._store_folder.write_text(
            f"{self._table}/{folder}/{_SUCCESS_MARKER}",
            json.dumps(layout._asdict()) if layout else "",
        )

    def superseded(self) -> list[str]:
        """Return the obsolete folders and week partitions that the table will never read again."""
        layout = self.layout()
        all_folders = self._listed()
        active_paths = set(layout.folders)
        referenced_folders = {folder.split("/")[0] for folder in layout.folders}
        candidates = [
            folder for folder in all_folders if place_of(folder)[0] <= layout.last_load
        ]
        while candidates and not self._mark(candidates.pop()):
            continue
        path_groups = (
            (
                self._weeks(folder)
                if folder in referenced_folders - active_paths
                else [folder]
            )
            for folder in candidates
        )
        return [
            path for group in path_groups for path in group if path not in active_paths
        ]

    def _weeks(self, folder: str) -> list[str]:
        return [
            f"{folder}/{week}"
            for week in self._store_folder.names(f"{self._table}/{folder}")
        ]

    def _listed(self) -> list[str]:
        return sorted(self._store_folder.names(self._table), key=place_of)

    def _mark(self, folder: str) -> str | None:
        marker_path = f"{self._table}/{folder}/{_SUCCESS_MARKER}"
        if folder not in self._marks and self._store_folder.exists(marker_path):
            self._marks[folder] = self._store_folder.read_text(marker_path)
        return self._marks.get(folder)
