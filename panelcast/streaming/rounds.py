"""Score live rounds as their rows arrive (Structured Streaming).

``live_rows`` is read as a file stream.  Each micro-batch:

1. predicts its rows with the saved run's models and appends the predictions
   to a round-partitioned store in the shared folder, under
   ``rows/round_no=<r>/batch=<b>``.  A replayed batch (after a restart)
   overwrites its own partitions, so nothing is stored twice;
2. collects the round numbers it touched (a handful of integers);
3. re-reads the stored predictions of those rounds only (partition pruning),
   keeps the latest row per id, and neutralizes and ranks each round whole.
   Rows of earlier batches are not predicted again;
4. overwrites exactly those rounds in the sink, partitioned by
   ``round_no`` with dynamic partition overwrite.

So a late or re-sent row only ever rewrites its own round, a re-sent copy
never adds a row, and restarting from the checkpoint gives the same sink as
an uninterrupted run.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.plans import live_jobs
from panelcast.session import new_work_dir
from panelcast.sources import tables as T

SINK_SCHEMA = "id string, prediction double, round_no int"


def _overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def round_batch_writer(spark: SparkSession, root: str, run_dir: str, work: str, sink: str):
    """The ``foreachBatch`` function: store the batch, re-score touched rounds."""
    store = f"{work}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = [r["round_no"] for r in batch.select("round_no").distinct().collect()]
        if not touched:
            return
        new = live_jobs.member_scores(spark, root, run_dir, live_jobs.latest_rows(batch))
        _overwrite_partitions(new.withColumn("batch", F.lit(int(batch_id))), store, ["round_no", "batch"])
        rows = spark.read.parquet(store).where(F.col("round_no").isin(touched)).drop("batch")
        scored = live_jobs.rank_members(spark, run_dir, rows)
        _overwrite_partitions(scored.select("id", "prediction", "round_no"), sink, ["round_no"])

    return handle


def start_round_stream(spark: SparkSession, root: str, run_dir: str, work: str,
                       source: str | None = None, max_files: int = 1,
                       available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``.

    ``source`` is a folder (or file) of live-row Parquet files, the dataset's
    ``live_rows`` by default; files are taken oldest first, ``max_files`` per
    batch.  ``work`` holds the checkpoint, the row store and the sink.
    """
    src = source or T.table_path(root, T.LIVE)
    schema = spark.read.parquet(src).schema
    if _is_file(spark, src):
        # A file stream watches a folder or a glob; a one-file table is
        # watched through a glob that matches only that file.
        head, _, name = src.rstrip("/").rpartition("/")
        src = f"{head}/[{name[0]}]{name[1:]}"
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
              .option("latestFirst", "false").parquet(src))
    writer = (stream.writeStream
              .foreachBatch(round_batch_writer(spark, root, run_dir, work, f"{work}/sink"))
              .option("checkpointLocation", f"{work}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stop_after(query: StreamingQuery, batches: int, timeout_s: float = 600.0) -> None:
    """Stop a running stream once it has finished so many batches; the next one may be cut off.

    A restart with the same work folder reads on from there."""
    end = time.monotonic() + timeout_s
    while query.lastProgress is None or query.lastProgress["batchId"] < batches - 1:
        if query.awaitTermination(0.1) or time.monotonic() > end:
            query.stop()
            raise TimeoutError(f"the stream ended or stood still before batch {batches}")
    query.stop()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_sink(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(SINK_SCHEMA).parquet(f"{work}/sink").select(
        "round_no", "id", "prediction")


def score_rounds_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                        work: str | None = None, source: str | None = None,
                        timeout_s: float | None = None) -> DataFrame:
    """Run the round stream over everything available, then return the sink:
    one row per ``(round_no, id)``.  Restarting with the same ``work``
    folder resumes from its checkpoint."""
    run = run_dir or live_jobs.default_run(spark, root)
    out = work or new_work_dir(spark, "round_stream")
    query = start_round_stream(spark, root, run, out, source)
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the round stream has not ended within {timeout_s} s; "
                           f"a restart with work={out!r} goes on from its checkpoint")
    if query.exception() is not None:
        raise query.exception()
    return read_sink(spark, out)
