"""Files of one training run in a shared folder: parameters, config, metrics
and models.  Small JSON documents are written as one-line text tables so
every executor and later job can read them from the shared file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARAMS = "params"
CONFIG = "config"
METRICS = "metrics"


def write_json(spark: SparkSession, path: str, obj: Any) -> None:
    """Write one JSON document as a one-row text table at ``path``."""
    spark.createDataFrame([(json.dumps(obj, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> Any | None:
    """The JSON document at ``path``, or None when nothing was written."""
    if not exists(path):
        return None
    rows = spark.read.text(path).collect()
    return json.loads(rows[0][0]) if rows else None


def exists(path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark reads."""
    sc = SparkSession.builder.getOrCreate().sparkContext  # the running session, from any thread
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()).exists(found)


def write_metrics(report: DataFrame, run_dir: str) -> None:
    """Store a run's metrics, one JSON row per prediction column (nulls kept,
    with the schema beside them); a rerun replaces them.

    The rows are computed first, so a report that fails leaves the old metrics."""
    spark = report.sparkSession
    rows = spark.createDataFrame(report.collect(), report.schema)
    rows.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(f"{run_dir}/{METRICS}")
    write_json(spark, f"{run_dir}/{METRICS}_schema", report.schema.jsonValue())


def read_metrics(spark: SparkSession, run_dir: str) -> DataFrame:
    schema = read_json(spark, f"{run_dir}/{METRICS}_schema")
    reader = spark.read.schema(StructType.fromJson(schema)) if schema else spark.read
    return reader.json(f"{run_dir}/{METRICS}")


def submission_path(out_dir: str, round_label: int | str) -> str:
    return f"{out_dir.rstrip('/')}/round={round_label}"


def write_submissions(scored: DataFrame, out_dir: str, group: str = "round_no") -> DataFrame:
    """Write each round's ``id,prediction`` as CSV with a header under ``out_dir/round=<label>``.

    Only the rounds in ``scored`` are replaced.  Returns all that is written there.
    """
    spark, kind = scored.sparkSession, scored.schema[group].dataType.simpleString()
    (scored.select("id", "prediction", F.col(group).alias("round")).hint("rebalance", "round").write.partitionBy("round")
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", "true").csv(out_dir))
    written = spark.read.schema(f"id string, prediction double, round {kind}").option("header", "true").csv(out_dir)
    return written.select(F.col("round").alias(group), "id", "prediction")
