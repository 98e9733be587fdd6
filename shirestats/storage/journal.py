"""An append-only log of small records on shared storage, each written atomically."""

import json
import re
from collections.abc import Iterator

from shirestats.storage.files import Folder


class Journal:
    """A log stored as JSON files in a subfolder, numbered consecutively from 1."""

    def __init__(self, folder: Folder, name: str) -> None:
        self._folder = folder
        self._name = name
        self._known = 0

    def __len__(self) -> int:
        if not self._known:
            matches = (
                re.fullmatch(r"(\d+)\.json", name)
                for name in self._folder.names(self._name)
            )
            self._known = max((int(match[1]) for match in matches if match), default=0)
        seq_no = self._known
        while self._folder.exists(self._file(seq_no + 1)):
            seq_no += 1
        self._known = seq_no
        return seq_no

    def __iter__(self) -> Iterator[dict]:
        return map(self.read, range(1, len(self) + 1))

    def read(self, seq_no: int) -> dict:
        return json.loads(self._folder.read_text(self._file(seq_no)))

    def last(self) -> dict | None:
        seq_no = len(self)
        return self.read(seq_no) if seq_no else None

    def write(self, seq_no: int, record: dict) -> None:
        """Append a record. Fail if a concurrent writer has already used the sequence number."""
        self._folder.create_text(self._file(seq_no), json.dumps(record, indent=1))
        self._known = seq_no

    def _file(self, seq_no: int) -> str:
        return f"{self._name}/{seq_no:08d}.json"
