"""Load log that resolves a table's current parts without scanning its full load history."""

import json
from collections.abc import Callable
from typing import NamedTuple

from fleetgauge.sources.folders import Folder

LOADS_PER_PAGE = 32


class Load(NamedTuple):
    parts: list[str]
    supersedes: list[str]


class _Manifest(NamedTuple):
    """Snapshot of the table state, covering all log pages before ``page``."""

    page: int
    parts: list[str]
    unfinished: list[str]


class LoadLog:
    """A paged write-ahead log: each load is registered on the last page before it is written.

    A manifest snapshots the older pages, so readers only replay the loads after it. The manifest
    is only an optimization: a stale or partially written one resolves to the same parts.
    """

    def __init__(
        self, folder: Folder, get_committed_load: Callable[[str], Load | None]
    ):
        self.folder = folder
        self._finished_load = get_committed_load
        self._known: dict[str, Load | None] = {}

    def enter(self, load_id: str) -> None:
        """Register a load, retrying if a concurrent page close may have missed the entry."""
        page = self._last_page(self._manifest().page)
        (self.folder / str(page)).write_note(load_id)
        if self._last_page(page) > page:
            self.enter(load_id)
        elif len(self.folder.glob(f"{page}/*")) >= LOADS_PER_PAGE:
            self.close_page()

    def close_page(self) -> None:
        """Open a new page first, then snapshot the earlier pages into the manifest."""
        manifest = self._manifest()
        last_page = self._last_page(manifest.page)
        (self.folder / str(last_page + 1)).create()
        self.folder.write_note(
            "manifest", json.dumps(self._extended(manifest, last_page))
        )

    def current_parts(self) -> list[str]:
        manifest = self._manifest()
        return self._extended(manifest, self._last_page(manifest.page)).parts

    def _manifest(self) -> _Manifest:
        return _Manifest(*self.folder.read_hint("manifest") or (0, [], []))

    def _last_page(self, page: int) -> int:
        while (self.folder / str(page + 1)).exists():
            page += 1
        return page

    def _extended(self, manifest: _Manifest, last_page: int) -> _Manifest:
        pages = (
            self.folder / str(page) for page in range(manifest.page, last_page + 1)
        )
        load_ids = {
            *manifest.unfinished,
            *(name for page in pages for name in page.glob("*")),
        }
        loads = {
            name: self._known.get(name) or self._finished_load(name)
            for name in load_ids
        }
        self._known = loads
        committed_loads = list(filter(None, loads.values()))
        parts = {
            *manifest.parts,
            *(part for load in committed_loads for part in load.parts),
        }
        parts -= {part for load in committed_loads for part in load.supersedes}
        return _Manifest(
            last_page + 1, sorted(parts), [name for name in loads if not loads[name]]
        )
