"""A list store for tests of the list writer, which needs a client on every executor."""

from __future__ import annotations

import json
import os
import uuid


class FileListStore:
    """A list store kept as append-only push logs in a shared folder.

    Stands in for a key-value server: every client
    writes its `lpush` calls to its own log file, and `lists()` replays the
    logs into the lists a server would hold.  Only one log is written per
    partition, and all pushes of a key come from one partition, so replaying
    each log in order reproduces every list.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self):
        return _FileListClient(self.folder)

    def lists(self) -> dict[str, list[str]]:
        result: dict[str, list[str]] = {}
        for name in sorted(os.listdir(self.folder)):
            with open(os.path.join(self.folder, name), encoding="utf-8") as fh:
                for line in fh:
                    call = json.loads(line)
                    target = result.setdefault(call["key"], [])
                    for value in call["values"]:
                        target.insert(0, value)
        return result


class _FileListClient:
    def __init__(self, folder: str):
        os.makedirs(folder, exist_ok=True)
        self._fh = open(os.path.join(folder, f"push-{uuid.uuid4().hex}.log"), "w",
                        encoding="utf-8")

    def lpush(self, key: str, *values: str) -> None:
        self._fh.write(json.dumps({"key": key, "values": list(values)}) + "\n")

    def close(self) -> None:
        self._fh.close()
