"""The commit log of completed loads.

Each load unit's facts form one *part* of the fact table: a folder that also holds the unit's commit record.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

# The series name for staged batches, the series name for legacy facts from incomplete batches, and the
# prefix of every streaming query's series name.
BATCHES = "batch"
UNFINISHED = "unfinished"
STREAM = "stream-"
COMMIT_RECORD_FILE = "_receipt.json"
PART_NAME_PATTERN = r"[A-Za-z0-9-]+_(-?[0-9]+)(?:\.r([0-9]+))?"


@dataclass(frozen=True)
class Receipt:
    """Metadata and row counts for one load, stored and committed atomically with its facts."""

    series: str
    number: int
    facts_added: int
    total_price: str
    facts_total: int
    last_key: int
    staged_rows: int | None = None
    unsound_rows: int | None = None
    unlabelled_rows: int | None = None
    new_members: dict[str, int] = field(default_factory=dict)
    used_keys: dict[str, int] = field(default_factory=dict)
    """For facts migrated from another system, the highest key referenced per dimension, including orphaned keys."""
    origin: str | None = None
    revision: int = 0
    """How many times the load unit has been corrected. Only the highest revision of a number is active."""

    @property
    def part(self) -> str:
        return part_name(self.series, self.number, self.revision)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Receipt:
        return cls(**json.loads(text))


class CommitLog:
    """The active commit records. Totals are updated incrementally, so adding a record doesn't rescan the log."""

    def __init__(self, records: Iterable[Receipt]):
        self._by_number: dict[int, list[Receipt]] = {}
        self.facts_total = self.last_key = 0
        for record in records:
            self.add(record)

    @property
    def receipts(self) -> list[Receipt]:
        return [record for records in self._by_number.values() for record in records]

    def facts_staying(self, number: int, revision: int) -> int:
        """Return the total fact count, excluding the facts that this revision of the load unit supersedes."""
        superseded = [
            existing
            for existing in self._by_number.get(number, ())
            if existing.revision < revision
        ]
        return self.facts_total - sum(existing.facts_added for existing in superseded)

    def add(self, record: Receipt) -> None:
        """Add a commit record, replacing earlier revisions with the same number."""
        self.facts_total = (
            self.facts_staying(record.number, record.revision) + record.facts_added
        )
        self.last_key = (
            max(self.last_key, record.last_key) if self._by_number else record.last_key
        )
        retained = [
            existing
            for existing in self._by_number.get(record.number, ())
            if existing.revision >= record.revision
        ]
        self._by_number[record.number] = [*retained, record]


def part_name(series: str, number: int, revision: int = 0) -> str:
    """Return the name of the folder that holds a load unit's rows within a table."""
    name = f"{series}_{number}" + (f".r{revision}" if revision else "")
    if not re.fullmatch(PART_NAME_PATTERN, name):
        raise ValueError(
            f"the name of a series consists of letters, digits and hyphens, unlike {series!r}"
        )
    return name


def find_superseded_parts(names: Iterable[str]) -> list[str]:
    """Return the part names for which ``names`` contains a later revision of the same load unit."""
    parts = [
        (int(match[1]), int(match[2] or 0), name)
        for name in names
        if (match := re.fullmatch(PART_NAME_PATTERN, name))
    ]
    latest_revisions = {number: revision for number, revision, _ in sorted(parts)}
    return [
        name for number, revision, name in parts if revision < latest_revisions[number]
    ]
