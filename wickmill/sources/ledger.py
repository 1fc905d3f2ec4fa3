"""A commit log of small, numbered JSON records, each committing one change to a set of tables."""

import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterable

from wickmill.folders import Folder


def hash_file_names(names: Iterable[str]) -> str:
    """Return a short, order-independent digest of a set of file names."""
    return hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest()[:32]


def _file(version: int) -> str:
    return f"{version:08}.json"


class CommitLog:
    """Immutable records, versioned consecutively from 1. Finding the latest needs no directory listing."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def last(self) -> int:
        """Return the latest version, or 0 if the log is empty."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda version: not self._has(version),
            )
            - 1
        )

    def read(self, version: int) -> dict:
        """Return the record for ``version``, or an empty record for version 0."""
        if version and not self._has(version):
            raise LookupError(f"{self._folder.path} has no record {version}")
        return json.loads(self._folder.read_text(_file(version))) if version else {}

    def add(self, record: dict, after: int) -> int:
        """Commit ``record`` as version ``after + 1`` and return that version. Fail if it already exists."""
        self._folder.mark(_file(after + 1), json.dumps(record, sort_keys=True))
        return after + 1

    def _has(self, version: int) -> bool:
        return self._folder.is_marked(_file(version))
