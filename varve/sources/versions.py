"""A table's commit log: numbered version files that list the data in each snapshot."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from itertools import count
from typing import NamedTuple

from pyspark.sql.types import StructType

from varve.sources.locations import Location


class TombstoneSet(NamedTuple):
    """A folder with ``size`` bytes of tombstones that apply to older rows in partitions from ``first_week`` onward."""

    size: int
    first_week: str


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data ``folders`` with their sizes in bytes, and the tombstones (``masks``) to apply."""

    number: int
    schema: StructType
    folders: Mapping[str, int] = field(default_factory=dict)
    masks: Mapping[str, TombstoneSet] = field(default_factory=dict)
    notes: Mapping[str, str] = field(default_factory=dict)

    def adding(
        self, folders: Mapping[str, int], instead_of: Collection[str] = ()
    ) -> TableVersion:
        """Return a copy with the given data folders added and those in ``instead_of`` removed."""
        retained = {
            folder: size
            for folder, size in self.folders.items()
            if folder not in instead_of
        }
        return replace(self, folders={**retained, **folders})

    def masking(
        self,
        folders: Mapping[str, int],
        first_week: str,
        instead_of: Collection[str] = (),
    ) -> TableVersion:
        """Return a copy with the given tombstone folders added and those in ``instead_of`` removed."""
        retained = {
            folder: tombstones
            for folder, tombstones in self.masks.items()
            if folder not in instead_of
        }
        return replace(
            self,
            masks=retained
            | {
                folder: TombstoneSet(size, first_week)
                for folder, size in folders.items()
            },
        )


@dataclass(frozen=True)
class VersionLog:
    """A folder of version files, numbered consecutively from 1."""

    location: Location

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._file(1).exists()

    def latest(self) -> TableVersion | None:
        """Return the latest version, if any. Exponential search keeps this fast even for long-running streams."""

        def is_missing(number: int) -> bool:
            return not self._file(number).exists()

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        if upper_bound == 1:
            return None
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        metadata = json.loads(self._file(number).read_text())
        tombstones = {
            folder: TombstoneSet(*entry) for folder, entry in metadata["masks"].items()
        }
        return TableVersion(
            number,
            StructType.fromJson(metadata["schema"]),
            metadata["folders"],
            tombstones,
            metadata["notes"],
        )

    def add(self, version: TableVersion) -> None:
        """Commit a version, raising ``FileExistsError`` if another writer already committed the same number."""
        metadata = {
            "schema": version.schema.jsonValue(),
            "folders": dict(version.folders),
            "masks": dict(version.masks),
            "notes": dict(version.notes),
        }
        self._file(version.number).publish_text(json.dumps(metadata))

    def _file(self, number: int) -> Location:
        return self.location / f"{number:012d}.json"
