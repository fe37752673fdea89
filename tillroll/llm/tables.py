"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import work_dir

BATCH_ROWS = 1_000
BATCH_BYTES = 8 << 20
#: The rows of one key are joined in pieces of at most this part of all rows.
PIECES = 1_000


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the corpus folder, by any path that Spark's readers open."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Work that several later steps read is done once, and losing an executor
    afterwards costs a read instead of a rerun.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", name, fresh=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first longer one that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python tasks by at most ``BATCH_ROWS`` rows or ``BATCH_BYTES`` at a time.

    Spark's usual 10,000 rows are made for numbers; of texts they would fill a
    worker's memory.  The setting stays in the session, for all its later
    queries; every operator that hands texts to Python tasks calls this.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    copies: str,
    spread_by: list[str],
    how: str = "inner",
    total: int | None = None,
) -> DataFrame:
    """``rows`` joined to ``groups``, which has one row for each ``key`` and its number of rows in ``copies``.

    One key may hold a third of all rows.  The rows of a common key are dealt
    into pieces by a hash of ``spread_by``, and its group is repeated for each
    piece.  Pieces hold at least one row in ``PIECES``, so there are at most
    ``PIECES`` common keys to broadcast and twice as many repeated groups.
    ``total``, the number of rows, is counted if not given.
    """
    if total is None:
        total = groups.agg(F.sum(copies)).first()[0] or 0
    pieces = F.ceil(F.col(copies) / (total // PIECES + 1))
    common = groups.select(key, pieces.alias("_pieces")).where("_pieces > 1")
    piece = F.pmod(F.xxhash64(*spread_by), F.coalesce("_pieces", F.lit(1)))
    dealt = rows.join(F.broadcast(common), key, "left").withColumn("_piece", piece).drop("_pieces")
    repeated = groups.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
    return dealt.join(repeated, [key, "_piece"], how).drop("_piece")
