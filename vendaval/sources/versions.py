"""Table versions, each stored as a folder of Parquet files with JSON metadata sidecars."""

import json
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendaval.distributed.lookup import bloom_anti_join
from vendaval.sources.files import SharedPath
from vendaval.sources.layout import BATCH_COLUMN, TableMetadata

METADATA_FILE = "_table.json"
PROPERTIES_FILE = "_properties.json"
CHANGES_FOLDER = "_changes"


class TableVersion:
    """A single table version, committed by writing its metadata file after its data.

    Upserts are stored in separate folders and become visible once listed in the `changes` property.
    They are merged on read, superseding all earlier rows with the same `key`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str = "") -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{name}")

    @cached_property
    def details(self) -> TableMetadata | None:
        metadata = self._read_json(METADATA_FILE)
        return TableMetadata(**metadata) if metadata else None

    def complete(self, metadata: TableMetadata) -> None:
        self.path(METADATA_FILE).write_text(json.dumps(asdict(metadata)))
        self.details = metadata

    def properties(self) -> dict:
        return self._read_json(PROPERTIES_FILE)

    def set_properties(self, **properties: object) -> None:
        if properties:
            self.path(PROPERTIES_FILE).write_text(
                json.dumps(self.properties() | properties)
            )

    def base_rows(self, metadata: TableMetadata | None = None) -> DataFrame:
        """Read the base rows without applying upserts."""
        metadata = metadata or self.details
        df = self.spark.read.schema(metadata.row_type).parquet(self.folder)
        return df.select(metadata.columns) if metadata.partition_by else df

    def changed_rows(self) -> DataFrame | None:
        """Read all upserted rows with their `batch_id`, including superseded rows."""
        change_folders = self.properties().get("changes")
        if not change_folders:
            return None
        reader = self.spark.read.schema(self.details.row_type.add(BATCH_COLUMN, "long"))
        return reader.parquet(
            *(f"{self.folder}/{CHANGES_FOLDER}/{name}" for name in change_folders)
        )

    def rows(self) -> DataFrame:
        """Return the current rows, with the latest upserts applied."""
        base_df = self.base_rows()
        changes_df = self.changed_rows()
        if changes_df is None:
            return base_df
        properties = self.properties()
        key_columns = properties["key"]
        change_folders = properties["changes"]
        # A folder named `<batch_id>-...` contains a single batch, so no row supersedes another.
        is_single_batch = len(change_folders) == 1 and "-" in change_folders[0]
        batch_rank = F.rank().over(
            Window.partitionBy(*key_columns).orderBy(F.desc(BATCH_COLUMN))
        )
        latest_df = (
            changes_df
            if is_single_batch
            else changes_df.withColumn("_age", batch_rank).filter("_age = 1")
        )
        return (
            bloom_anti_join(base_df, changes_df, key_columns)
            .select(base_df.columns)
            .union(latest_df[base_df.columns])
        )

    def rows_sql(self) -> str | None:
        """Return the SQL equivalent of `rows` for a catalog view; None if there are no upserts."""
        properties = self.properties()
        if not properties.get("changes"):
            return None
        columns = ", ".join(self.details.columns)
        key_columns = ", ".join(properties["key"])
        folder = self.folder.replace("`", "``")
        changes_table = (
            f"parquet.`{folder}/{CHANGES_FOLDER}/{{{','.join(properties['changes'])}}}`"
        )
        return f"""
            SELECT {columns} FROM parquet.`{folder}` ANTI JOIN {changes_table} USING ({key_columns})
            UNION ALL
            SELECT {columns}
            FROM (SELECT *, rank() OVER (PARTITION BY {key_columns} ORDER BY {BATCH_COLUMN} DESC) AS _age
                  FROM {changes_table})
            WHERE _age = 1"""

    def _read_json(self, name: str) -> dict:
        file = self.path(name)
        return json.loads(file.read_text()) if file.exists() else {}
