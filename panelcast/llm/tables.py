"""Input tables, and tables that one job writes and reads again."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import new_work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def replace_text(documents: DataFrame, found: DataFrame, added: Sequence[str],
                 change: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """All rows and columns of `documents`, with a new `text` and the columns `added` at the end.

    `change` gets the text, the doc_id and the row of `found` (one for each doc_id) as a struct, null
    where there is none, and returns a struct: the new text, then the added columns in order.  The rows
    are carried as a struct meanwhile, so their columns may have any name.
    """
    kept = [c for c in documents.columns if c not in added]
    rows = documents.select(F.col("doc_id").alias("key"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    joined = rows.join(found.select(F.col("doc_id").alias("key"), F.struct(*found.columns).alias("found")), "key", "left")
    done = joined.select("row", change(F.col("row.text"), F.col("row.doc_id"), F.col("found")).alias("new"))
    parts = done.schema["new"].dataType.names
    return done.select(*[(F.col("new")[parts[0]] if c == "text" else F.col("row")[c]).alias(c) for c in kept],
                       *[F.col("new")[part].alias(name) for part, name in zip(parts[1:], added)])


class Scratch:
    """Tables that a job writes below the shared folder, to cut lineage.

    A written table survives lost executors, is computed once however often it
    is read, and lets adaptive execution split skewed joins on it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_work_dir(spark, job)
        self.made: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object has written and nothing reads any more."""
        sc = self.spark.sparkContext
        for name in names:
            self.made.remove(name)
            path = sc._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
