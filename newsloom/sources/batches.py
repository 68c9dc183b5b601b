"""Parquet tables partitioned by batch, so that rewriting a batch is idempotent."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsloom.plans.sizing import create_local_frame
from newsloom.plans.upsert import Upsert
from newsloom.sources import files


def write_batch(rows: DataFrame, path: str, batch: int | str) -> None:
    """Overwrite the partition for `batch` with `rows`. Spark commits the partition once the write completes."""
    writer = (
        rows.withColumn("batch", F.lit(batch))
        .write.partitionBy("batch")
        .mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


@dataclass(frozen=True)
class BatchTable:
    """A batch-partitioned table in a job's output directory, with an optional upsert rule to merge rows by key."""

    name: str
    schema: str
    upsert: Upsert | None = None

    def write(self, rows: DataFrame, output: str, batch: int | str) -> None:
        """Write one batch without reading or rewriting other partitions."""
        combined = self.upsert.combine(rows) if self.upsert else rows
        typed_cols = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        ]
        write_batch(combined.select(*typed_cols), self._path(output), batch)

    def append(self, rows: DataFrame, output: str) -> None:
        """Append rows to the partitions given by their `batch` column. Unlike `write`, this is not idempotent."""
        projected = rows.select(*StructType.fromDDL(self.schema).names, "batch")
        projected.write.partitionBy("batch").parquet(self._path(output), mode="append")

    def numbers(self, spark: SparkSession, output: str) -> list[int]:
        """List the stored batch IDs in ascending order. Requires integer batch IDs."""
        return sorted(
            int(name.partition("=")[2])
            for name in files.list_names(spark, self._path(output), "batch=*")
        )

    def has(
        self, spark: SparkSession, output: str, batch: int | str | None = None
    ) -> bool:
        """Return whether the table, or the given batch partition, exists."""
        return files.exists(spark, self._path(output, batch))

    def read(
        self, spark: SparkSession, output: str, batch: int | str | None = None
    ) -> DataFrame:
        """Read the table or one batch, applying any upsert rule. Return an empty DataFrame if nothing is stored."""
        if not self.has(spark, output, batch):
            return create_local_frame(spark, [], self.schema)
        rows = (
            spark.read.schema(self.schema)
            .parquet(self._path(output, batch))
            .drop("batch")
        )
        return self.upsert.combine(rows) if self.upsert else rows

    def read_numbered(
        self, spark: SparkSession, output: str, numbers: Iterable[int]
    ) -> DataFrame:
        """Read the given batches unmerged, with their `batch` column, without listing other partitions."""
        paths = [
            self._path(output, batch_id)
            for batch_id in numbers
            if self.has(spark, output, batch_id)
        ]
        schema = f"{self.schema}, batch bigint"
        if not paths:
            return create_local_frame(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self._path(output))
            .parquet(*paths)
        )

    def _path(self, output: str, batch: int | str | None = None) -> str:
        return f"{output}/{self.name}" + ("" if batch is None else f"/batch={batch}")
