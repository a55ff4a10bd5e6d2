"""Metadata about a table's latest change, used to resume an interrupted job."""

import json
from collections.abc import Callable, Mapping

from crewhouse.errors import NotReady
from crewhouse.files import HadoopDirectory

type Marks = Mapping[str, str | int | list[int] | None]


class Journal:
    """A small versioned JSON document. Each version is a new numbered file, so a complete version is always readable."""

    def __init__(self, folder: HadoopDirectory):
        self.folder = folder
        self._expected: int | None = None
        self._drop_own_version: Callable[[], object] = lambda: None

    def read(self) -> dict:
        return self._version(self._latest())

    def take_over(self) -> dict:
        """Return the latest document and use its version as the base for subsequent updates."""
        self._expected = self._latest()
        return self._version(self._expected)

    def update(self, marks: Marks | None = None, **entries) -> None:
        """Atomically update marks and entries. Fails if another writer has committed since `take_over`."""
        if self._latest() != self._expected:
            raise NotReady(
                f"another job has changed {self.folder.name} in the meantime"
            )
        metadata = self._version(self._expected) | entries
        metadata["marks"].update(marks or {})
        drop_new_version = self.folder.add_text(
            _file_name(self._expected + 1), json.dumps(metadata)
        )
        self._expected += 1
        self._drop_own_version()
        self._drop_own_version = drop_new_version

    def _latest(self) -> int:
        return max(
            (
                int(name.removesuffix(".json"))
                for name in self.folder.glob("[0-9]*.json")
            ),
            default=0,
        )

    def _version(self, version: int) -> dict:
        return (
            json.loads(self.folder.read_text(_file_name(version)))
            if version
            else {"marks": {}}
        )


def _file_name(version: int) -> str:
    return f"{version:012}.json"
