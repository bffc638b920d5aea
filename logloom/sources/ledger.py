"""Atomic writes to plain Parquet directories using a commit log (the ledger).

A job writes to its own directory and then commits by appending a small ledger entry. Readers load only
committed directories, so they never see partial output from a failed job, and a committed batch (``delivery``)
is not applied twice. A single writer at a time is assumed; nothing is overwritten or deleted.

    <root>/ledger/000000000.json      {"delivery": ..., "folder": ..., "replaces": ..., "content": ...}
    <root>/data/write=<id>/table=<name>/...
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logloom.sources.files import Files
from logloom.sources.tables import empty_table


@dataclass(frozen=True)
class LedgerEntry:
    delivery: str
    folder: str
    replaces: bool
    content: str = ""


def table_path(folder: str, table: str) -> str:
    """Return the path of ``table`` within a commit's data directory."""
    return f"{folder}/table={table}"


class Ledger:
    """A durable commit log of the writes under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark)
        self._entries: dict[int, LedgerEntry] = {}
        self._version = 0

    def version(self) -> int:
        """Return the number of commits, using exponential search to stay fast on long histories."""
        step = 1
        while step:
            if self._files.exists(self._record_path(self._version + step - 1)):
                self._version += step
                step *= 2
            else:
                step //= 2
        return self._version

    def history(self) -> Iterator[LedgerEntry]:
        """Yield the commits, newest first. Entries are loaded lazily and cached."""
        for version in reversed(range(self.version())):
            if version not in self._entries:
                self._entries[version] = LedgerEntry(
                    **json.loads(self._files.read_text(self._record_path(version)))
                )
            yield self._entries[version]

    def find(self, batch_id: str) -> LedgerEntry | None:
        return next(
            (entry for entry in self.history() if entry.delivery == batch_id), None
        )

    def live_folders(self) -> list[str]:
        """Return the data directories of the latest full replacement and all later commits, oldest first."""
        folders = []
        for entry in self.history():
            folders.append(f"{self.root}/{entry.folder}")
            if entry.replaces:
                break
        return folders[::-1]

    def read(
        self, table: str, schema: StructType, folders: list[str] | None = None
    ) -> DataFrame:
        """Read ``table`` from ``folders``, which defaults to ``live_folders()``."""
        folders = self.live_folders() if folders is None else folders
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/data")
        return reader.parquet(
            *[table_path(folder, table) for folder in folders]
        ).select(*schema.names)

    @contextmanager
    def writing(
        self, batch_id: str, replaces: bool = False, content: Callable[[], object] = str
    ) -> Iterator[str]:
        """Yield a new output directory and commit it if the block exits without an error.

        ``content`` is called at commit time to get a fingerprint of the batch.
        Raises ``FileExistsError`` if a concurrent writer committed first.
        """
        version = self.version()
        folder = f"data/write={version:09d}-{uuid4().hex}"
        yield f"{self.root}/{folder}"
        self.record(version, LedgerEntry(batch_id, folder, replaces, str(content())))

    def record(self, version: int, entry: LedgerEntry) -> None:
        """Atomically commit ``entry``, making its data visible to readers."""
        self._files.create_text(self._record_path(version), json.dumps(asdict(entry)))

    def _record_path(self, version: int) -> str:
        return f"{self.root}/ledger/{version:09d}.json"
