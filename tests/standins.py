"""A key-value store, a search cluster and a queue topic kept as files, for tests without servers."""

from __future__ import annotations

import json
import os
import sys

from pyspark import cloudpickle

# Executors don't have this module, so its classes travel with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileKeyValueClient:
    """A key-value store with one file per key; it knows the commands the sinks send."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        os.makedirs(folder, exist_ok=True)

    def _path(self, key: str) -> str:
        return os.path.join(self.folder, key.encode("utf-8").hex())

    def _load(self, key: str, empty):
        try:
            with open(self._path(key), encoding="utf-8") as fh:
                return json.load(fh)["data"]
        except FileNotFoundError:
            return empty

    def _save(self, key: str, data) -> None:
        with open(self._path(key), "w", encoding="utf-8") as fh:
            json.dump({"key": key, "data": data}, fh)

    def length(self, key: str) -> int:
        return len(self._load(key, []))

    def execute(self, commands: list[tuple]) -> None:
        for op, key, field, value in commands:
            if op == "SET":
                self._save(key, value)
            elif op == "RPUSH":
                self._save(key, self._load(key, []) + [value])
            elif op == "SADD":
                self._save(key, sorted(set(self._load(key, [])) | {value}))
            elif op == "HSET":
                data = self._load(key, {})
                data[field] = value
                self._save(key, data)

    def dump(self) -> dict:
        out = {}
        for name in os.listdir(self.folder):
            with open(os.path.join(self.folder, name), encoding="utf-8") as fh:
                doc = json.load(fh)
            out[doc["key"]] = doc["data"]
        return out

    def close(self) -> None:
        pass


class FileBulkClient:
    """Appends bulk bodies to a file per client: a stand-in search cluster."""

    def __init__(self, folder: str) -> None:
        os.makedirs(folder, exist_ok=True)
        self.handle = open(os.path.join(folder, f"bulk-{os.getpid()}-{id(self)}.ndjson"), "a", encoding="utf-8")

    def bulk(self, body: str) -> None:
        self.handle.write(body)
        self.handle.flush()

    def close(self) -> None:
        self.handle.close()
