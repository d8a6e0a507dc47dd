"""Versioned Parquet tables stored under a common root directory."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vendaval.distributed.lookup import bloom_prefilter, bloom_anti_join
from vendaval.sources.catalog import CatalogEntry
from vendaval.sources.files import SharedPath
from vendaval.sources.layout import (
    BATCH_COLUMN,
    COMPRESSION_OPTIONS,
    ORDER_COLUMN,
    TableMetadata,
    cluster_by_keys,
)
from vendaval.sources.scratch import materialize
from vendaval.sources.versions import CHANGES_FOLDER, TableVersion

VERSIONS_FOLDER = "_versions"
COMMITTER_OPTION = "mapreduce.fileoutputcommitter.algorithm.version"
# Each upsert slows down reads, so the table is compacted after this many.
UPSERTS_PER_COMPACTION = 50


class TableNotReady(LookupError):
    """Raised when a table has no committed version."""


class Warehouse:
    """Manage plain Parquet tables in `<root>/<table>/_versions/<number>`.

    Replacing a table writes a new version. Readers see the previous version until the new one is
    committed, so a failed write does not affect them. With a `namespace`, tables are also registered
    in the session catalog as `<namespace>.<table>`. Concurrent writes to a table are not supported.

    A directory or catalog table that another system wrote under a table's name is rejected unless
    listed in `adopt`. Adopted tables can be read and replaced, but their files are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str | None = None,
        adopt: Collection[str] = (),
    ):
        self.spark = spark
        self.root = SharedPath(spark, root).qualified()
        self.namespace = namespace
        self.adopt = frozenset(adopt)

    def qualified_name(self, name: str) -> str:
        if not self.namespace:
            raise ValueError(f"The warehouse in {self.root} has no catalog namespace")
        return f"{self.namespace}.{name}"

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return any(version.details for version in self._versions(name))

    def path(self, name: str) -> str:
        """Return the directory of the table's current version."""
        return self._current(name).folder

    def details(self, name: str) -> TableMetadata:
        return self._current(name).details

    def properties(self, name: str) -> dict:
        """Return the current version's properties, or an empty dict if no version is committed."""
        committed = (version for version in self._versions(name) if version.details)
        return next((version.properties() for version in committed), {})

    def set_properties(self, name: str, **properties: object) -> None:
        """Set properties on the current committed version. Replacing the table clears them."""
        self._current(name).set_properties(**properties)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot, in its saved order if any. Read again after a write."""
        if name in self.adopt and not self.has(name):
            return self.read_foreign(name)
        df = self._current(name).rows()
        is_ordered = ORDER_COLUMN in df.columns
        return df.orderBy(ORDER_COLUMN).drop(ORDER_COLUMN) if is_ordered else df

    def read_base(self, name: str) -> DataFrame:
        """Read the base rows and columns as originally written, ignoring later upserts."""
        return self._current(name).base_rows()

    def read_changes(self, name: str) -> DataFrame | None:
        """Return all upserted rows with their `batch_id`, or None if there are no upserts."""
        return self._current(name).changed_rows()

    def read_history(self, name: str) -> DataFrame:
        """Read all stored rows, including those superseded by upserts, without a join or sort."""
        version = self._current(name)
        base_df = version.base_rows()
        changes_df = version.changed_rows()
        return (
            base_df
            if changes_df is None
            else base_df.union(changes_df.drop(BATCH_COLUMN))
        )

    def read_foreign(self, name: str) -> DataFrame:
        """Read an adopted table's externally written data, even after the table is replaced."""
        if name not in self.adopt:
            raise FileExistsError(f"{name} is left alone unless it is adopted")
        catalog_df = self._entry(name).foreign_rows() if self.namespace else None
        if catalog_df is not None:
            return catalog_df
        if not self._has_foreign_files(name):
            raise TableNotReady(f"There is no {name} to adopt in {self.root}")
        return self.spark.read.parquet(self._folder(name))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        description: str = "",
        shuffle: bool = True,
        properties: Mapping[str, object] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Create or fully replace the table, regardless of its layout, and return the stored rows.

        Rows are co-located and sorted by `cluster_by`, so filters on those columns skip most files
        and row groups. `rows` may be derived from the table itself. `check` validates the written
        data before it is published and can abort the write by raising an exception.
        """
        metadata = TableMetadata(
            rows.schema.jsonValue(), partition_by, cluster_by, description
        )
        version = self._next_version(name)
        version.path().make_own_folder()
        try:
            metadata.writer(rows, shuffle).parquet(version.folder, mode="append")
            written_df = version.base_rows(metadata)
            if check:
                check(written_df)
        except Exception:
            version.path().remove_if_own()
            raise
        version.set_properties(**(properties or {}))
        self._publish(name, version, metadata)
        return written_df

    @contextmanager
    def writing_apart(
        self, rows: DataFrame, table_col: Column
    ) -> Iterator[Callable[..., DataFrame]]:
        """Stage several tables in one write, routing each row to the table named by `table_col`.

        Yields `publish(name, columns, description="")`, which replaces a table with its staged rows.
        """
        staging_dir = SharedPath(self.spark, f"{self.root}/_incoming/{uuid4().hex}")

        def publish(
            name: str, columns: Sequence[str], description: str = ""
        ) -> DataFrame:
            version = self._next_version(name)
            schema = rows.select(*columns).schema
            staging_dir.move_out(f"table={name}", version.path())
            self._publish(
                name,
                version,
                TableMetadata(schema.jsonValue(), description=description),
            )
            return version.base_rows()

        staging_dir.make_own_folder()
        try:
            writer = rows.withColumn("table", table_col).write.partitionBy("table")
            writer.parquet(staging_dir.qualified(), mode="append")
            yield publish
        finally:
            staging_dir.remove_if_own()

    def replace_partitions(
        self, name: str, rows: DataFrame, *, shuffle: bool = True
    ) -> None:
        """Replace the partitions present in `rows` using dynamic partition overwrite.

        `rows` may be derived from the table itself. If they have not been shuffled since being
        read, they are still clustered and `shuffle` can be disabled.
        """
        version = self._partitioned(name)
        writer = version.details.writer(rows, shuffle).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(version.folder, mode="overwrite")
        self._refresh(name, version)

    def replace_partition(self, name: str, value: object, rows: DataFrame) -> None:
        """Overwrite the partition for `value` with `rows`, even if `rows` is empty."""
        version = self._partitioned(name)
        (partition_column,) = version.details.partition_by
        partition_df = rows.select(
            [column for column in version.details.columns if column != partition_column]
        )
        cluster_by_keys(partition_df, version.details.cluster_by).write.parquet(
            f"{version.folder}/{partition_column}={value}", mode="overwrite"
        )
        if (changes_df := version.changed_rows()) is None:
            self._refresh(name, version)
        else:
            self._write_changes(
                name, version, changes_df.filter(F.col(partition_column) != value), []
            )

    def append(self, name: str, rows: DataFrame, *, shuffle: bool = True) -> None:
        """Append rows using the table's existing layout, creating the table if needed."""
        if not self.has(name):
            self.replace(name, rows)
            return
        version = self._current(name)
        _discard_uncommitted_append(version)
        version.details.writer(rows, shuffle).parquet(version.folder, mode="append")
        self._refresh(name, version)

    def append_missing(
        self,
        name: str,
        rows: DataFrame,
        key: str,
        within: Column | None = None,
        *,
        shuffle: bool = True,
    ) -> None:
        """Idempotently append the rows whose `key` is not in the table. See `missing`."""
        self.append(
            name,
            self.missing(name, rows, key, within, shuffle=shuffle),
            shuffle=shuffle,
        )

    def missing(
        self,
        name: str,
        rows: DataFrame,
        key: str,
        within: Column | None = None,
        *,
        shuffle: bool = True,
    ) -> DataFrame:
        """Return the rows whose `key` is not in the table.

        Scans `rows` twice and does not shuffle the table. The `within` predicate restricts the
        lookup to the part of the table that can contain those keys. With `shuffle=False`, a third
        scan lets rows stay in their partitions unless their key may already exist.
        """
        if not self.has(name):
            return rows
        existing_df = self.read_history(name).filter(
            F.lit(True) if within is None else within
        )
        candidate_keys_df = bloom_prefilter(existing_df.select(key), rows, key)
        if shuffle:
            return rows.join(candidate_keys_df, key, "left_anti")
        return bloom_anti_join(rows, materialize(candidate_keys_df), [key])

    def append_batch(self, name: str, batch_id: int, rows: DataFrame) -> None:
        """Write rows to a `batch_id` partition. A replayed batch overwrites its earlier attempt."""
        batch_df = rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        self.declare(name, batch_df.schema, partition_by=[BATCH_COLUMN])
        self.replace_partition(name, batch_id, batch_df)

    def upsert(
        self,
        name: str,
        batch_id: int,
        rows: DataFrame,
        key: Sequence[str],
        **properties: object,
    ) -> None:
        """Upsert `rows`, superseding all existing rows with the same `key`, which must not be null.

        Only the incoming rows are written, and they are committed atomically with `properties`.
        Batch IDs must increase; a replayed batch replaces its earlier attempt.
        """
        if not self.has(name):
            self.replace(name, rows, properties=properties)
            return
        version = self._current(name)
        change_folders = version.properties().get("changes", [])
        retained_folders = [
            folder for folder in change_folders if not folder.startswith(f"{batch_id}-")
        ]
        batch_df = rows.select(
            *version.details.columns, F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN)
        )
        self._write_changes(
            name,
            version,
            batch_df,
            retained_folders,
            f"{batch_id}-",
            key=key,
            **properties,
        )

    def compact(self, name: str, min_upserts: int | None = None) -> None:
        """Fold the upserts into a new version, by default once there are UPSERTS_PER_COMPACTION."""
        properties = self.properties(name)
        if len(properties.get("changes", [])) >= (
            min_upserts or UPSERTS_PER_COMPACTION
        ):
            metadata = self.details(name)
            self.replace(
                name,
                self.read(name),
                partition_by=metadata.partition_by,
                cluster_by=metadata.cluster_by,
                description=metadata.description,
                properties=properties | {"changes": []},
            )

    def declare(
        self,
        name: str,
        schema: StructType,
        *,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        """Create an empty table for incremental writes if it does not exist."""
        if not self.has(name):
            version = self._next_version(name)
            version.path().make_own_folder()
            self._publish(
                name,
                version,
                TableMetadata(schema.jsonValue(), partition_by, cluster_by),
            )

    def drop_superseded(self, name: str, keep: int = 0) -> None:
        """Delete this run's superseded versions, retaining the latest `keep` committed ones."""
        for version in self._superseded(name):
            if keep and version.details:
                keep -= 1
            else:
                version.path().remove_if_own()

    def unused_folders(self) -> list[str]:
        """List all superseded version directories. Those from earlier runs need manual cleanup."""
        tables = filter(str.isidentifier, SharedPath(self.spark, self.root).names())
        return [version.folder for name in tables for version in self._superseded(name)]

    def _folder(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"Not a table name: {name!r}")
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[TableVersion]:
        """List the table's versions, newest first, including uncommitted ones."""
        versions_dir = f"{self._folder(name)}/{VERSIONS_FOLDER}"
        version_numbers = filter(
            str.isdigit, reversed(SharedPath(self.spark, versions_dir).names())
        )
        return [
            TableVersion(self.spark, f"{versions_dir}/{number}")
            for number in version_numbers
        ]

    def _current(self, name: str) -> TableVersion:
        for version in self._versions(name):
            if version.details:
                return version
        raise TableNotReady(f"{name} is missing or incomplete in {self.root}")

    def _superseded(self, name: str) -> list[TableVersion]:
        versions = self._versions(name)
        return next(
            (
                versions[i + 1 :]
                for i, version in enumerate(versions)
                if version.details
            ),
            [],
        )

    def _partitioned(self, name: str) -> TableVersion:
        version = self._current(name)
        if not version.details.partition_by:
            raise ValueError(
                f"{name} is not partitioned, so it can only be replaced whole"
            )
        return version

    def _has_foreign_files(self, name: str) -> bool:
        return any(
            entry[0] not in "._"
            for entry in SharedPath(self.spark, self._folder(name)).names()
        )

    def _next_version(self, name: str) -> TableVersion:
        """Return the next unused version, rejecting externally owned tables unless adopted."""
        if name not in self.adopt and (
            (self._has_foreign_files(name) and not self.has(name))
            or (self.namespace and self._entry(name).is_foreign())
        ):
            raise FileExistsError(
                f"{name} was not written by this warehouse; adopt it to replace it"
            )
        versions = self._versions(name)
        next_number = int(versions[0].folder.rpartition("/")[2]) + 1 if versions else 1
        return TableVersion(
            self.spark, f"{self._folder(name)}/{VERSIONS_FOLDER}/{next_number:09}"
        )

    def _publish(
        self, name: str, version: TableVersion, metadata: TableMetadata
    ) -> None:
        version.complete(metadata)
        if self.namespace:
            self._entry(name).point_at(version)
        # Retain the previous version for in-flight reads.
        self.drop_superseded(name, keep=1)

    def _write_changes(
        self,
        name: str,
        version: TableVersion,
        rows: DataFrame,
        kept: list[str],
        prefix: str = "",
        **properties: object,
    ) -> None:
        folder = f"{prefix}{uuid4().hex[:12]}"
        rows.write.options(**COMPRESSION_OPTIONS).parquet(
            f"{version.folder}/{CHANGES_FOLDER}/{folder}"
        )
        version.set_properties(changes=[*kept, folder], **properties)
        if self.namespace:
            self._entry(name).point_at(version)

    def _entry(self, name: str) -> CatalogEntry:
        return CatalogEntry(self.spark, self.namespace, name, self.root)

    def _refresh(self, name: str, version: TableVersion) -> None:
        if self.namespace:
            self._entry(name).refresh(version)


def _discard_uncommitted_append(version: TableVersion) -> None:
    """Discard task output from an interrupted append so the next append does not commit it.

    Hadoop's default committer moves any output it finds in `_temporary` into the table. The v2
    algorithm only cleans up that directory at job commit, so an empty v2 append clears it.
    """
    if version.path("_temporary").exists():
        empty_writer = version.details.writer(version.base_rows().limit(0))
        empty_writer.option(COMMITTER_OPTION, 2).parquet(version.folder, mode="append")
