"""Register stored tables in the session catalog so they can be queried with SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vendaval.sources.versions import TableVersion

OWNER_PROPERTY = "vendaval.root"
LEGACY_SUFFIX = "_legacy"


def scan_table(
    spark: SparkSession, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a catalog table by its qualified name, optionally selecting a subset of columns."""
    table = spark.table(name)
    return table if columns is None else table.select(*columns)


class CatalogEntry:
    """The catalog entry `<namespace>.<table>` for the warehouse at `root`."""

    def __init__(self, spark: SparkSession, namespace: str, table: str, root: str):
        self.spark = spark
        self.namespace = namespace
        self.name = f"{namespace}.{table}"
        self.root = root

    def is_foreign(self) -> bool:
        """Return whether the entry exists but was not registered by this warehouse."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        return (
            dict(self._run("SHOW TBLPROPERTIES {}").collect()).get(OWNER_PROPERTY)
            != self.root
        )

    def foreign_rows(self) -> DataFrame | None:
        """Read the foreign table under its original or legacy name, or return None if absent."""
        name = self.name if self.is_foreign() else self.name + LEGACY_SUFFIX
        return self.spark.table(name) if self.spark.catalog.tableExists(name) else None

    def point_at(self, version: TableVersion) -> None:
        """Register `version` under this name as a table, or as a view if it has upserts.

        The switch is atomic unless the entry type or schema changes, or the table is partitioned.
        A foreign table is renamed rather than dropped, since dropping could delete its data.
        """
        catalog = self.spark.catalog
        metadata = version.details
        view_sql = version.rows_sql()
        if self.is_foreign():
            self._set_aside()
        if not catalog.tableExists(self.name):
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [self.namespace]
            )
        elif (entry := catalog.getTable(self.name)).tableType == "VIEW":
            if not view_sql:
                self._run("DROP VIEW {}")
        elif (
            not view_sql
            and (entry.description or "") == metadata.description
            and self._fits(version)
        ):
            self._run("ALTER TABLE {} SET LOCATION ?", version.folder)
            return
        else:
            self._run("DROP TABLE {}")

        metadata_ddl = f"COMMENT ? TBLPROPERTIES ('{OWNER_PROPERTY}' = ?)"
        if view_sql:
            self._run(
                f"CREATE OR REPLACE VIEW {{}} {metadata_ddl} AS {view_sql}",
                metadata.description,
                self.root,
            )
            return
        partition_keys = ", ".join(metadata.partition_by)
        storage_ddl = (
            f"USING parquet PARTITIONED BY ({partition_keys})"
            if partition_keys
            else "USING parquet"
        )
        statement = f"CREATE TABLE {{}} ({metadata.row_type.toDDL()}) {storage_ddl} {metadata_ddl} LOCATION ?"
        self._run(statement, metadata.description, self.root, version.folder)
        if partition_keys:
            catalog.recoverPartitions(self.name)

    def refresh(self, version: TableVersion) -> None:
        """Refresh the entry to pick up added or replaced files, registering it if missing."""
        if not self.spark.catalog.tableExists(self.name):
            self.point_at(version)
        elif not version.rows_sql():
            if version.details.partition_by:
                self.spark.catalog.recoverPartitions(self.name)
            self.spark.catalog.refreshTable(self.name)

    def _set_aside(self) -> None:
        legacy_name = self.name + LEGACY_SUFFIX
        catalog = self.spark.catalog
        self._run("ALTER TABLE {} RENAME TO IDENTIFIER(?)", legacy_name)
        # Renaming a managed table moves its folder, but some catalogs keep stale partition paths.
        is_managed = catalog.getTable(legacy_name).tableType == "MANAGED"
        if is_managed and any(
            column.isPartition for column in catalog.listColumns(legacy_name)
        ):
            self.spark.sql("REPAIR TABLE IDENTIFIER(?) SYNC PARTITIONS", [legacy_name])

    def _fits(self, version: TableVersion) -> bool:
        """Return whether the table and `version` are unpartitioned and have the same schema."""
        actual = [
            (row.col_name, row.data_type)
            for row in self._run("DESCRIBE TABLE {}").collect()
        ]
        expected = [
            (field.name, field.dataType.simpleString())
            for field in version.details.row_type
        ]
        return actual == expected and not version.details.partition_by

    def _run(self, statement: str, *params: str) -> DataFrame:
        """Run a parameterized SQL statement, binding the first {} to this entry's name."""
        return self.spark.sql(
            statement.replace("{}", "IDENTIFIER(?)", 1), [self.name, *params]
        )
