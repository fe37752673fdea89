"""Writing and reading back the tables jobs produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    dynamic: bool = False,
    fmt: str = "parquet",
) -> None:
    """Overwrite the table at ``path``.  With ``dynamic=True`` only the
    partitions present in ``df`` are replaced (the others stay)."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_table_at(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read a written table (partition columns included), optionally with a
    declared schema and a column selection."""
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*columns) if columns else df
