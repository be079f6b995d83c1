"""A staging directory whose partitions can be read and overwritten independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyloom.sources.folders import Folder

STAGING = "staging_no"
SCHEMA_FILE = "_schema.json"


class StagingDirectory:
    """Parquet data in ``<path>/rows/staging_no=<n>/<column>=<id>``; reads use each partition's latest version.

    A version is committed only once its partition manifest exists in ``<path>/partitions/staging_no=<n>``.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str) -> None:
        self.spark, self.column = spark, partition_col
        self._rows = Folder(spark, path) / "rows"
        self._lists = Folder(spark, path) / "partitions"

    def replace(self, df: DataFrame, partitions: DataFrame) -> None:
        """Overwrite the given partitions with ``df``; any that have no rows in ``df`` become empty."""
        version_name = f"{STAGING}={self._rows.count(f'{STAGING}=*') + 1:08d}"
        with self._rows.publishing(version_name) as pending:
            df.write.partitionBy(self.column).parquet(pending.path)
        with self._lists.publishing(version_name) as pending:
            partitions.select(self.column).distinct().write.parquet(pending.path)
            pending.write_json(SCHEMA_FILE, df.schema.jsonValue())

    def read(self, partition: int | None = None) -> DataFrame:
        """Return the current rows of all partitions, or of a single one using partition pruning."""
        latest_manifest = self._lists.last(f"{STAGING}=*")
        if not latest_manifest:
            raise FileNotFoundError(f"nothing has been staged in {self._rows.path}")
        schema = StructType.fromJson(latest_manifest.read_json(SCHEMA_FILE))
        latest_versions = (
            self.spark.read.parquet(self._lists.path)
            .groupBy(self.column)
            .agg(F.max(STAGING).alias(STAGING))
        )
        df = self.spark.read.schema(
            StructType([*schema]).add(STAGING, "integer")
        ).parquet(self._rows.path)
        if partition is not None:
            df = df.filter(F.col(self.column) == partition)
        return df.join(latest_versions, [self.column, STAGING], "left_semi").select(
            schema.names
        )
