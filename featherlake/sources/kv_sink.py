"""Export key-value pairs to an external key-value service from the executors.

Each partition opens one client from a caller-supplied factory and sends its pairs in
batches, so nothing passes through the driver and the number of round trips is
rows / batch_size rather than rows. Writes are plain sets of fixed keys to fixed values, so a
rerun (or a retried task) writes the same pairs again.

``DirectoryKVClient`` is a file-backed client for local runs and tests: every batch becomes
one JSON-lines file, in a folder on any file system pyarrow can open (local, HDFS, object
stores). Lines carry their write time, and readers take each key's latest value, so a rerun
replaces values like a key-value service does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
import hashlib
import json
import sys
import time
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The per-partition writer and the file-backed client run on executors; shipping this
# module's code with each task means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class KVClient(Protocol):
    def set_many(self, pairs: list[tuple[str, str]]) -> None: ...

    def close(self) -> None: ...


def _batches(rows: Iterable, size: int) -> Iterator[list[tuple[str, str]]]:
    batch: list[tuple[str, str]] = []
    for row in rows:
        batch.append((row[0], row[1]))
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def publish(pairs: DataFrame, client_factory: Callable[[], KVClient], batch_size: int = 1000) -> None:
    """Send every (key, value) row of ``pairs`` to the store, batched per partition."""

    def send(rows):
        client = client_factory()
        try:
            for batch in _batches(rows, batch_size):
                client.set_many(batch)
        finally:
            client.close()

    pairs.select("key", "value").foreachPartition(send)


class DirectoryKVClient:
    """A key-value "store" kept as JSON-lines files in one folder (URI or local path)."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._fs = None
        self._base = None

    def _open(self):
        if self._fs is None:
            from pyarrow import fs as pafs
            root = "file://" + self.root[5:] if self.root.startswith("file:/") and "://" not in self.root else self.root
            self._fs, self._base = pafs.FileSystem.from_uri(root) if "://" in root \
                else (pafs.LocalFileSystem(), root)
            self._fs.create_dir(self._base, recursive=True)
        return self._fs

    def set_many(self, pairs: list[tuple[str, str]]) -> None:
        fsys = self._open()
        now = time.time_ns()
        body = "".join(json.dumps({"key": k, "value": v, "written": now}) + "\n" for k, v in pairs).encode()
        name = hashlib.sha256(json.dumps(pairs).encode()).hexdigest()[:32]
        with fsys.open_output_stream(f"{self._base}/batch-{name}.json") as out:
            out.write(body)

    def close(self) -> None:
        self._fs = None


class DirectoryKVFactory:
    """Picklable factory handing each task its own ``DirectoryKVClient``."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self) -> DirectoryKVClient:
        return DirectoryKVClient(self.root)


def read_directory_store(spark: SparkSession, root: str) -> DataFrame:
    """The pairs a ``DirectoryKVClient`` folder holds: the latest value of every key."""
    lines = spark.read.schema("key string, value string, written bigint").json(root)
    return lines.groupBy("key").agg(F.max_by("value", F.struct("written", "value")).alias("value"))
