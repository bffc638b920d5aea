"""A persisted table with one current row per key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from logloom.sources.ledger import Ledger, table_path


class KeyedTable:
    """A merge-on-read table: upserts write only changed rows, and reads return the latest version of each key.

    Upsert cost therefore scales with the number of changes, not the table size. Once
    ``compact_after`` writes have accumulated, the next upsert compacts them into a single snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int,
    ):
        self.ledger = Ledger(spark, root)
        self._columns = schema.names
        self._stored_schema = StructType(list(schema)).add("version", "long")
        self._key = list(key)
        self._compact_after = compact_after

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``among``, which must contain only key columns."""
        folders = self.ledger.live_folders()
        df = self.ledger.read("rows", self._stored_schema, folders)
        if among is not None:
            df = df.join(among, among.columns, "semi")
        return self._present(self._latest(df) if len(folders) > 1 else df).select(
            *self._columns
        )

    def upsert(self, changes_df: DataFrame, batch_id: str) -> None:
        """Upsert ``changes_df`` (at most one row per key). A row whose non-key columns are all null deletes its key."""
        df = self._versioned(changes_df)
        should_compact = len(self.ledger.live_folders()) >= self._compact_after
        if should_compact:
            df = self._present(
                self._latest(
                    df.unionByName(self.ledger.read("rows", self._stored_schema))
                )
            )
        self._write(df, batch_id, replaces=should_compact)

    def replace(self, df: DataFrame, batch_id: str) -> None:
        """Replace the entire table contents with ``df``."""
        self._write(self._versioned(df), batch_id, replaces=True)

    def _versioned(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self._columns, lit(self.ledger.version()).cast("long").alias("version")
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(
            reduce(
                or_,
                [
                    col(name).isNotNull()
                    for name in self._columns
                    if name not in self._key
                ],
            )
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        values = struct(*[name for name in df.columns if name not in self._key])
        return (
            df.groupBy(*self._key)
            .agg(max_by(values, "version").alias("row"))
            .select(*self._key, "row.*")
        )

    def _write(self, df: DataFrame, batch_id: str, replaces: bool) -> None:
        with self.ledger.writing(batch_id, replaces) as folder:
            df.write.parquet(table_path(folder, "rows"))
