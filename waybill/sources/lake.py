"""Versioned Parquet tables under one root directory, with atomic multi-table commits.

Every write goes to a new directory, called a *part*. A part is visible only once a versioned manifest
lists it, so readers still see the last committed version if a job fails midway. Nothing is ever
overwritten or deleted. A lake supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import dataclasses
import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators import keyed
from waybill.operators.sizes import largest_source_bytes
from waybill.session import tuned
from waybill.sources.files import StoragePath
from waybill.sources.scratch import new_scratch_path
from waybill.tables import Table

# A task sorts or joins whole buckets, which take over ten times their on-disk size in memory.
BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16
# Keep Parquet pages small, because a filter on the sort column reads whole pages.
SORTED_PAGE_ROWS = 1_000
# At MAX_PATCHES, compact patches into one, or into the base part if they total at least MAX_PATCH_RATIO of its size.
MAX_PATCHES = 8
MAX_PATCH_RATIO = 0.25

_PART_NAME_PATTERN = re.compile(r"/v(?P<version>\d+)-[0-9a-f]{12}$")


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit fails because another job committed the same version first."""


@dataclasses.dataclass(frozen=True)
class TablePart:
    """A Parquet directory that belongs to a table. Rows in a patch override older rows with the same key."""

    path: str
    version: int
    size: int
    buckets: int | None = None
    is_patch: bool = False


class Snapshot:
    """A view of all tables at one version. ``marks`` holds job bookmarks, committed atomically with the data."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        parts: Mapping[str, Sequence[TablePart]],
        marks: Mapping,
    ):
        self.spark = spark
        self.version = version
        self.parts = dict(parts)
        self.marks: dict[str, Any] = dict(marks)
        self._bucketed_scans: dict[str, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written."""
        return self._resolve(table, self.parts.get(table.name, ()))

    def browse(self, table: Table) -> DataFrame:
        """Read a table without bucketing, so that no write access to the Spark catalog is required."""
        return self.read(dataclasses.replace(table, bucketed=False))

    def read_appended(self, table: Table, after_version: int) -> DataFrame:
        """Read the rows added to an append-only table after ``after_version``, without scanning older files."""
        return self._scan(
            table,
            [
                part
                for part in self.parts.get(table.name, ())
                if part.version > after_version
            ],
        )

    def was_written(self, table: Table, after_version: int = 0) -> bool:
        return any(
            part.version > after_version for part in self.parts.get(table.name, ())
        )

    def size(self, table: Table) -> int:
        """Return the total size of the table's files in bytes."""
        return sum(part.size for part in self.parts.get(table.name, ()))

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register tables as temporary SQL views; ``gold.shipments`` becomes ``gold_shipments``."""
        for table in tables:
            self.browse(table.public).createOrReplaceTempView(
                table.name.replace(".", "_")
            )

    def _resolve(self, table: Table, parts: Sequence[TablePart]) -> DataFrame:
        base_df = self._scan(table, [part for part in parts if not part.is_patch])
        patch_dfs = [self._scan(table, [part]) for part in parts if part.is_patch]
        return (
            keyed.upsert(base_df, *patch_dfs, key=table.key) if patch_dfs else base_df
        )

    def _scan(self, table: Table, parts: Sequence[TablePart]) -> DataFrame:
        if not parts:
            return table.empty(self.spark)
        if not table.bucketed:
            return self.spark.read.schema(table.ddl).parquet(
                *(part.path for part in parts)
            )
        return reduce(
            DataFrame.union, (self._scan_buckets(table, part) for part in parts)
        )

    def _scan_buckets(self, table: Table, part: TablePart) -> DataFrame:
        if part.path not in self._bucketed_scans:
            with _catalog_name(self.spark) as name:
                register_bucketed_table(self.spark, name, table, part)
                # Adding metadata keeps a projection above the scan. Without one, Spark 4.1 loses the bucketing
                # in most unions, and returns incorrect results when grouping a union of bare bucketed scans.
                self._bucketed_scans[part.path] = self.spark.table(name).withMetadata(
                    table.key, {"bucketed": True}
                )
        return self._bucketed_scans[part.path]


class Transaction(Snapshot):
    """The next, uncommitted version of the lake. Its writes are visible only to itself until commit.

    Write methods return the written rows, read back from storage, for reuse in downstream steps.
    """

    def __init__(self, root: StoragePath, snapshot: Snapshot):
        super().__init__(
            snapshot.spark, snapshot.version + 1, snapshot.parts, snapshot.marks
        )
        self.published = snapshot
        self._root = root
        self._bucketed_scans = snapshot._bucketed_scans
        bucket_counts = (
            part.buckets
            for parts in self.parts.values()
            for part in parts
            if part.buckets
        )
        self._buckets = max(
            bucket_counts, default=self.spark.sparkContext.defaultParallelism
        )

    def create(self, tables: Iterable[Table]) -> None:
        """Create an empty table for each of ``tables`` that does not exist yet."""
        for table in tables:
            if table.name not in self.parts:
                self._folder(table).make_folder()
                self.parts[table.name] = ()

    def attach(self, table: Table, path: str) -> None:
        """Add existing Parquet data to an append-only table in place. The data must not change afterwards."""
        location = StoragePath(self.spark, path)
        existing_parts = self.parts.get(table.name, ())
        if all(part.path != str(location) for part in existing_parts):
            self.parts[table.name] = (
                *existing_parts,
                TablePart(str(location), self.version, location.size()),
            )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        part = self._write(table, df)
        self.parts[table.name] = (*self.parts.get(table.name, ()), part)
        return self._scan(table, [part])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        self.parts[table.name] = (self._write(table, df),)
        return self.read(table)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert whole rows by key as a merge-on-read patch, so the write cost scales with the size of ``df``."""
        if not self.was_written(table):
            return self.replace(table, df)
        patch = self._write(table, df, is_patch=True)
        if patch.size:
            self.parts[table.name] += (patch,)
            self._merge_patches(table)
        return self._scan(table, [patch])

    def move(
        self, source: Table, target: Table, df: DataFrame, condition: Column
    ) -> tuple[DataFrame, DataFrame]:
        """In one pass, append matching rows to ``target`` and overwrite the unbucketed ``source`` with the rest."""
        staging_dir = self._new_part_folder(source)
        # Let each task write both partitions concurrently. Spark falls back to sorting at this many open files.
        with tuned(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", 3):
            df.select(*source.columns, condition.alias("moved")).write.partitionBy(
                "moved"
            ).parquet(str(staging_dir))
        self.parts[source.name] = ()
        self.create([target])
        written_dfs = []
        for table, partition_dir in (
            (source, staging_dir / "moved=false"),
            (target, staging_dir / "moved=true"),
        ):
            output_dir = self._new_part_folder(table)
            partition_dir.make_folder()
            partition_dir.move_to(output_dir)
            self.parts[table.name] += (
                TablePart(str(output_dir), self.version, output_dir.size()),
            )
            written_dfs.append(self._scan(table, self.parts[table.name][-1:]))
        return tuple(written_dfs)

    def greatest(self, table: Table, column: str) -> Any:
        """Return the maximum of a column in an append-only table, using a bookmark to avoid rescanning parts."""
        bookmark_key = f"{table.name}.greatest_{column}"
        version, previous_max = self.marks.get(bookmark_key, (0, None))
        max_expr = F.greatest(
            F.max(column), F.lit(previous_max).cast(table.types[column])
        )
        max_value, max_value_str = (
            self.read_appended(table, version)
            .agg(max_expr, max_expr.cast("string"))
            .first()
        )
        self.marks[bookmark_key] = [self.published.version, max_value_str]
        return max_value

    def colocate(self, table: Table, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with a bucketed table, so that combining the two does not shuffle the table.

        All tables share one bucket count, which doubles as the data grows and never shrinks.
        """
        return df.repartition(
            self.make_room(max(largest_source_bytes(df), self.size(table))), table.key
        )

    def read_colocated(self, table: Table) -> DataFrame:
        """Read a bucketed table, repartitioning only if the bucket count has grown since it was written."""
        needs_repartition = any(
            part.buckets != self._buckets for part in self.parts.get(table.name, ())
        )
        return (
            self.colocate(table, self.read(table))
            if needs_repartition
            else self.read(table)
        )

    def make_room(self, size: int) -> int:
        """Double the bucket count as needed for a table of ``size`` bytes, up to ``MAX_BUCKETS``, and return it."""
        while self._buckets * BUCKET_BYTES < size and self._buckets * 2 <= MAX_BUCKETS:
            self._buckets *= 2
        return self._buckets

    def _merge_patches(self, table: Table) -> None:
        base, *patches = self.parts[table.name]
        if len(patches) < MAX_PATCHES:
            return
        if sum(patch.size for patch in patches) >= MAX_PATCH_RATIO * base.size:
            self.replace(table, self.read(table))
        else:
            self.parts[table.name] = (
                base,
                self._write(table, self._resolve(table, patches), is_patch=True),
            )

    def _folder(self, table: Table) -> StoragePath:
        return self._root / table.name.replace(".", "/")

    def _new_part_folder(self, table: Table) -> StoragePath:
        return self._folder(table) / f"v{self.version}-{uuid4().hex[:12]}"

    def _write(self, table: Table, df: DataFrame, is_patch: bool = False) -> TablePart:
        output_dir = self._new_part_folder(table)
        if not table.bucketed:
            table.conform(df).write.parquet(str(output_dir))
            return TablePart(
                str(output_dir), self.version, output_dir.size(), None, is_patch
            )
        # Spark skips this shuffle when the input derives from bucketed tables.
        writer = self.colocate(table, table.conform(df)).write.bucketBy(
            self._buckets, table.key
        )
        if table.sort_by:
            writer = writer.sortBy(table.sort_by).option(
                "parquet.page.row.count.limit", SORTED_PAGE_ROWS
            )
        with _catalog_name(self.spark) as name:
            writer.saveAsTable(name, format="parquet", path=str(output_dir))
        return TablePart(
            str(output_dir), self.version, output_dir.size(), self._buckets, is_patch
        )


class Lake:
    """A collection of versioned tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self._manifests = self.root / "_versions"

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot of a committed version, the latest by default. Version 0 is the empty lake."""
        if version:
            return self._load(str(self._manifest(version)))
        latest_manifests = (
            self._manifests.glob("*.json", last=1) if version is None else []
        )
        return (
            self._load(latest_manifests[0])
            if latest_manifests
            else Snapshot(self.spark, 0, {}, {})
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def browse(self, table: Table) -> DataFrame:
        """Read the latest version of a table without its internal columns. Requires only read access."""
        return self.snapshot().browse(table.public)

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, commit, and return the stored rows."""
        with self.publishing() as txn:
            return txn.replace(table, df)

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        """Yield a transaction, and commit its changes if the block exits without an exception."""
        txn = Transaction(self.root, self.snapshot())
        yield txn
        if (txn.parts, txn.marks) == (txn.published.parts, txn.published.marks):
            return
        manifest = {"version": txn.version, "marks": txn.marks, "tables": txn.parts}
        try:
            self._manifest(txn.version).create_text(
                json.dumps(manifest, indent=1, default=dataclasses.asdict)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"version {txn.version} of {self.root} already exists"
            ) from exc

    def expired_parts(self, keep_versions: int) -> list[str]:
        """List superseded or orphaned part directories that the latest ``keep_versions`` versions do not reference.

        Deleting them is left to the storage owner. Parts of an in-progress transaction are never listed.
        """
        retained = [
            self._load(manifest)
            for manifest in self._manifests.glob("*.json", last=max(keep_versions, 1))
        ]
        live_paths = {
            part.path
            for snapshot in retained
            for parts in snapshot.parts.values()
            for part in parts
        }
        latest_version = retained[-1].version if retained else 0
        candidates = (
            (path, _PART_NAME_PATTERN.search(path)) for path in self.root.glob("*/*/v*")
        )
        return [
            path
            for path, m in candidates
            if m and int(m["version"]) <= latest_version and path not in live_paths
        ]

    def _load(self, manifest_path: str) -> Snapshot:
        manifest = json.loads(StoragePath(self.spark, manifest_path).read_text())
        parts = {
            name: tuple(TablePart(**part) for part in entries)
            for name, entries in manifest["tables"].items()
        }
        return Snapshot(self.spark, manifest["version"], parts, manifest["marks"])

    def _manifest(self, version: int) -> StoragePath:
        return self._manifests / f"{version:012d}.json"


def register_bucketed_table(
    spark: SparkSession, name: str, table: Table, part: TablePart
) -> None:
    """Register a bucketed part as an external table in the Spark catalog. Dropping the table keeps the files."""
    spark.sql(
        f"CREATE TABLE {name} ({table.ddl}) USING parquet "
        f"CLUSTERED BY ({table.key}) INTO {part.buckets} BUCKETS LOCATION :path",
        args={"path": part.path},
    )


@contextmanager
def _catalog_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table that is dropped on exit. Spark requires the catalog for bucketed I/O."""
    name = f"waybill_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
