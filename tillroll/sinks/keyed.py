"""Keyed tables where the latest row of a key wins, with a ledger of the batches already applied.

Without a table format that supports MERGE, an upsert writes merged rows to new folders and then
publishes them. Nothing that is published is ever changed or deleted, and data and ledger become
current together, by the last file of one small write: a job stopped at any point leaves the last
complete version current, and a restart applies exactly the batches that its ledger lacks. The merge
does not depend on order: for each key the row with the largest ordering value wins, so batches may
be applied in any grouping or order and give the same table.

One merge rewrites what it touches once, however many batches it applies, so incremental loads apply
all pending batches in one commit rather than one commit per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import list_dirs, path_exists


def latest_rows(df: DataFrame, keys: list[str], order: list[str], earliest: bool = False) -> DataFrame:
    """One row per key: the values of the row largest in ``order``, or smallest with ``earliest``.

    Exact repeats collapse. The winner is chosen by one aggregation, so a key's rows never need
    to be sorted or gathered as a group.
    """
    values = [c for c in df.columns if c not in keys]
    pick = F.min_by if earliest else F.max_by
    out = df.groupBy(*keys).agg(pick(F.struct(*values), F.struct(*order)).alias("_w"))
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values])


class Versions:
    """Numbered folders under ``root``; one counts once its ``ledger`` has been written completely."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _numbers(self) -> list[int]:
        return sorted(int(d[1:]) for d in list_dirs(self.spark, self.root) if d.startswith("v") and d[1:].isdigit())

    def path(self, version: int, part: str) -> str:
        return f"{self.root}/v{version:08d}/{part}"

    def current(self) -> int | None:
        for v in reversed(self._numbers()):
            if path_exists(self.spark, self.path(v, "ledger/_SUCCESS")):
                return v
        return None

    def next(self) -> int:
        """Past every folder, complete or not: what a stopped job left is ignored, never overwritten."""
        return max(self._numbers(), default=0) + 1

    def applied(self) -> DataFrame:
        """The ids of the batches that the current version holds."""
        v = self.current()
        return self.spark.createDataFrame([], "batch_id long") if v is None else self.spark.read.parquet(self.path(v, "ledger"))

    def holds(self, batch_id: int) -> bool:
        return not self.applied().where(F.col("batch_id") == batch_id).isEmpty()

    def publish(self, version: int, batch_ids: list[int] | DataFrame) -> None:
        """Make ``version`` current, with ``batch_ids`` added to the ledger."""
        new = (batch_ids.select(F.col(batch_ids.columns[0]).cast("bigint").alias("batch_id"))
               if isinstance(batch_ids, DataFrame)
               else self.spark.createDataFrame([(int(b),) for b in batch_ids], "batch_id long"))
        self.applied().unionByName(new).distinct().coalesce(1).write.parquet(self.path(version, "ledger"))


class KeyedTable:
    """A small latest-wins table, rewritten whole by each merge."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: list[str]):
        self.spark, self.keys, self.order = spark, keys, order
        self.versions = Versions(spark, root)

    def read(self) -> DataFrame | None:
        v = self.versions.current()
        return None if v is None else self.spark.read.parquet(self.versions.path(v, "data"))

    def merge(self, updates: DataFrame, batch_ids: list[int] | DataFrame) -> None:
        """Apply ``updates`` (rows of the table's schema) and record ``batch_ids`` as applied."""
        version, current = self.versions.next(), self.read()
        rows = updates if current is None else current.unionByName(updates.select(*current.columns))
        latest_rows(rows, self.keys, self.order).write.parquet(self.versions.path(version, "data"))
        self.versions.publish(version, batch_ids)


class PartitionedKeyedTable:
    """A latest-wins table whose merges read and rewrite only the partitions their keys fall in.

    ``partition_of`` maps a row to a partition value using key columns only (so a key never moves
    between partitions), preferably one that follows time, such as blocks of invoice numbers: a
    daily batch then touches a few recent partitions. Each merge writes those to a folder of its own.
    A version is a list of where every partition lies, one row each, and only the folders it names are
    ever listed or read. The current version is the view ``name`` in the catalog. With ``earliest``, the
    first row of a key in ``order`` wins instead of the last.
    """

    PART, MERGE = "_part", "_merge"

    def __init__(self, spark: SparkSession, root: str, name: str, keys: list[str], order: list[str],
                 partition_of: Column, earliest: bool = False):
        self.spark, self.root, self.name = spark, root.rstrip("/"), name
        self.keys, self.order, self.earliest = keys, order, earliest
        # Folder names hold plain characters only; values that become alike share a partition. Null is "p".
        value = F.coalesce(partition_of.cast("string"), F.lit(""))
        self.partition_of = F.concat(F.lit("p"), F.regexp_replace(value, "[^A-Za-z0-9_-]", "_"))
        self.versions = Versions(spark, f"{self.root}/versions")
        self._registered: str | None = None

    def part(self, name: str) -> DataFrame | None:
        """What the current version keeps under ``name``: ``places``, or a table that ``commit`` was given."""
        v = self.versions.current()
        return None if v is None else self.spark.read.parquet(self.versions.path(v, name))

    def _places(self) -> DataFrame | None:
        return self.part("places")

    def _folder(self, place) -> str:
        return f"{self.root}/data/{self.MERGE}={place[self.MERGE]}/{self.PART}={place[self.PART]}"

    def _rows(self, places: DataFrame) -> DataFrame | None:
        """The rows that lie at ``places``, read from their folders alone; None for no places."""
        folders = [self._folder(place) for place in places.collect()]
        return self.spark.read.parquet(*folders) if folders else None

    def read(self) -> DataFrame | None:
        places = self._places()
        return None if places is None else self._rows(places)

    def parts_of(self, rows: DataFrame) -> DataFrame:
        """The partitions that ``rows`` fall in (that of null included)."""
        return rows.select(self.partition_of.alias(self.PART)).distinct()

    def rows_in(self, parts: DataFrame) -> DataFrame | None:
        """The table's rows in the partitions ``parts``, or None if it has none there."""
        places = self._places()
        return None if places is None else self._rows(places.join(parts, self.PART, "left_semi"))

    def touched(self, updates: DataFrame) -> DataFrame | None:
        """The table's rows in the partitions that ``updates`` fall in."""
        return self.rows_in(self.parts_of(updates))

    def latest(self, old: DataFrame | None, updates: DataFrame) -> DataFrame:
        """One row per key of both."""
        rows = updates if old is None else old.unionByName(updates.select(*old.columns))
        return latest_rows(rows, self.keys, self.order, self.earliest)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write whole partitions to a new folder; returns their places, which count once committed."""
        merge = f"m{uuid.uuid4().hex}"
        target = f"{self.root}/data/{self.MERGE}={merge}"
        (rows.withColumn(self.PART, self.partition_of).hint("rebalance", self.PART)
         .write.partitionBy(self.PART).parquet(target))
        parts = [(d.removeprefix(f"{self.PART}="), merge) for d in list_dirs(self.spark, target) if d.startswith(self.PART)]
        return self.spark.createDataFrame(parts, f"{self.PART} string, {self.MERGE} string")

    def commit(self, new: DataFrame, batch_ids: list[int] | DataFrame, **tables: DataFrame) -> None:
        """Put the places ``new`` in force, and with them small ``tables`` that belong to the version."""
        before = self._places()
        if before is not None:
            new = before.join(new, self.PART, "left_anti").unionByName(new)
        version = self.versions.next()
        for name, table in {"places": new, **tables}.items():
            table.coalesce(1).write.parquet(self.versions.path(version, name))
        self.versions.publish(version, batch_ids)
        self.register()

    def merge(self, updates: DataFrame, batch_ids: list[int] | DataFrame) -> None:
        """Merge ``updates`` into the partitions they touch and record ``batch_ids`` as applied."""
        self.commit(self.store(self.latest(self.touched(updates), updates)), batch_ids)

    def register(self) -> None:
        """Point the catalog's view at the current version, as after a restart in a new session.

        The view reads a table whose partitions lie where the version says, so that queries list no other folder.
        """
        v = self.versions.current()
        places = [] if v is None else self._places().collect()
        if not places:
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.read().schema)
        table = f"{self.name}_{uuid.uuid4().hex[:8]}"
        self.spark.sql(f"CREATE TABLE {table} ({columns}, {self.PART} string) USING parquet PARTITIONED BY ({self.PART}) "
                       f"LOCATION '{self.root}/data'")
        self.spark.sql(f"ALTER TABLE {table} ADD " + " ".join(
            f"PARTITION ({self.PART} = '{p[self.PART]}') LOCATION '{self._folder(p)}'" for p in places))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT * EXCEPT ({self.PART}) FROM {table}")
        if self._registered:
            self.spark.sql(f"DROP TABLE {self._registered}")  # its rows stay: the folder is not the catalog's
        self._registered = table

    def superseded(self) -> list[str]:
        """Folders of earlier merges that the current version no longer reads, for the storage's own clean-up."""
        used = {self._folder(p) for p in self._places().collect()} if self._places() else set()
        data = f"{self.root}/data"
        return [f for m in list_dirs(self.spark, data) for p in list_dirs(self.spark, f"{data}/{m}")
                if (f := f"{data}/{m}/{p}") not in used]
