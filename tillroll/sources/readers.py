"""Readers for the raw tables.

Every table is read with its declared schema.  Parquet gets predicate
pushdown and column pruning from Catalyst; CSV is supported for deliveries
from spreadsheets and needs the declared schema (there is no inference).
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillroll.sources.schemas import SCHEMAS


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_path(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``: ``root/name.parquet`` when
    that exists, else ``root/name`` (a folder of files)."""
    single = os.path.join(root, f"{name}.{fmt}")
    return single if path_exists(spark, single) else os.path.join(root, name)


def table_bytes(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> int:
    """Size of the files of table ``name``, asked of the file system that holds them."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(spark, root, name, fmt))
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    delivered_as: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema.

    ``delivered_as`` maps declared column names to the names the files use,
    where those differ; the result has the declared names."""
    schema = schema or SCHEMAS[name]
    names = {f: f for f in schema.fieldNames()} | dict(delivered_as or {})
    delivered = StructType([StructField(names[f.name], f.dataType, f.nullable) for f in schema])
    reader = spark.read.format(fmt).schema(delivered)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    rows = reader.load(table_path(spark, root, name, fmt))
    return rows.withColumnsRenamed({names[f]: f for f in schema.fieldNames()}) if delivered_as else rows


def read_stream(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read raw table ``name`` as a stream of arriving files."""
    reader = spark.readStream.format(fmt).schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(table_path(spark, root, name, fmt))


@dataclass(frozen=True)
class PosTables:
    """The raw tables of one delivery folder, read lazily.

    ``delivered_as`` holds, per table, the column names that its files use
    instead of the declared ones."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    delivered_as: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt, delivered_as=self.delivered_as.get(name))

    @property
    def receipts(self) -> DataFrame:
        return self.table("receipts")

    @property
    def receipt_lines(self) -> DataFrame:
        return self.table("receipt_lines")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def shops(self) -> DataFrame:
        return self.table("shops")

    @property
    def members(self) -> DataFrame:
        return self.table("members")

    @property
    def member_updates(self) -> DataFrame:
        return self.table("member_updates")
