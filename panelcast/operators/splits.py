"""Era-based splits: walk-forward blocks, embargoed folds, era filters and
checkpoint assignment.  All of them number eras on the era-level table
(one row per era), then reach the rows with a join keyed on ``era``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.cleaning import era_table


def _numbered_eras(df: DataFrame) -> DataFrame:
    # Window over the era-level table only: one row per era.
    w = Window.orderBy("era_no", "era")
    return era_table(df).withColumn("_i", F.row_number().over(w) - 1)


def walk_forward_blocks(df: DataFrame, size: int = 104) -> DataFrame:
    """``(era, era_no, block, block_start, block_end, validates_block)``.

    Sorted eras 0..E-1 fall in block ``min(i div size, B - 1)`` with
    ``B = E div size``; block ``i + 1`` validates block ``i``.  Fewer eras
    than ``size`` is an error, raised when the result is computed.
    """
    eras = _numbered_eras(df)
    e = F.count(F.lit(1)).over(Window.partitionBy())
    nblocks = F.floor(e / F.lit(size)).cast("int")
    eras = eras.withColumn("_b", nblocks).withColumn(
        "_b", F.when(F.col("_b") >= 1, F.col("_b")).otherwise(
            F.raise_error(F.lit(f"fewer eras than the block size {size}")).cast("int")))
    eras = eras.withColumn("block", F.least(F.floor(F.col("_i") / size).cast("int"),
                                            F.col("_b") - 1))
    wb = Window.partitionBy("block")
    return (eras
            .withColumn("block_start", F.min_by("era", "era_no").over(wb))
            .withColumn("block_end", F.max_by("era", "era_no").over(wb))
            .withColumn("validates_block",
                        F.when(F.col("block") < F.col("_b") - 1, F.col("block") + 1))
            .select("era", "era_no", "block", "block_start", "block_end", "validates_block"))


def embargoed_folds(df: DataFrame, cv: int = 3, embargo: int = 12) -> DataFrame:
    """``(fold, era, era_no, role)`` for contiguous test folds of ``E div cv``
    eras (the last takes the remainder).  An era trains a fold when its
    number is below ``lo - embargo`` or above ``hi + embargo``; eras in the
    gap get no row."""
    eras = _numbered_eras(df)
    e = F.count(F.lit(1)).over(Window.partitionBy())
    fs = F.greatest(F.floor(e / F.lit(cv)), F.lit(1))
    eras = eras.withColumn("_fold", F.least(F.floor(F.col("_i") / fs), F.lit(cv - 1)).cast("int"))
    bounds = eras.groupBy("_fold").agg(F.min("era_no").alias("_lo"), F.max("era_no").alias("_hi"))
    pairs = eras.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(cv - 1))))
    # bounds has cv rows.
    pairs = pairs.join(F.broadcast(bounds.withColumnRenamed("_fold", "fold")), "fold")
    role = (F.when(F.col("_fold") == F.col("fold"), F.lit("test"))
            .when((F.col("era_no") < F.col("_lo") - embargo)
                  | (F.col("era_no") > F.col("_hi") + embargo), F.lit("train")))
    return (pairs.withColumn("role", role).where(F.col("role").isNotNull())
            .select("fold", "era", "era_no", "role"))


def filter_eras(df: DataFrame, eras: Sequence[str], exclude: bool = False) -> DataFrame:
    """Rows whose era label is (or, with ``exclude``, is not) in ``eras``."""
    inside = F.col("era").isin(list(eras))
    return df.where(F.col("era").isNull() | ~inside if exclude else inside)


def assign_checkpoints(blocks: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """``(block, checkpoint)`` for blocks from 1: the previous block's last
    era when a checkpoint was saved at exactly that era, else the checkpoint
    chosen for the block before.  Block 1 without a match is an error.

    ``blocks`` is the output of :func:`walk_forward_blocks`;
    ``checkpoints`` has one column ``era`` of checkpoint labels.
    """
    ends = blocks.select("block", "block_end").distinct()
    cps = checkpoints.select(F.col("era").alias("block_end"), F.lit(True).alias("_hit")).distinct()
    # Block-level table: one row per block.
    nxt = (ends.join(cps, "block_end", "left")
           .select((F.col("block") + 1).alias("block"),
                   F.when(F.col("_hit"), F.col("block_end")).alias("_match")))
    nxt = nxt.join(ends.select("block"), "block")
    w = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chosen = nxt.withColumn("checkpoint", F.last("_match", ignorenulls=True).over(w))
    chosen = chosen.withColumn("checkpoint", F.when(
        F.col("checkpoint").isNotNull(), F.col("checkpoint")).otherwise(
        F.raise_error(F.lit("no checkpoint at the end of the first training block"))
        .cast("string")))
    return chosen.select("block", "checkpoint")


def blocks_of(spark: SparkSession, blocks: DataFrame) -> list[tuple[int, str, str]]:
    """Block bounds ``(block, start, end)`` on the driver (one row per block)."""
    rows = blocks.select("block", "block_start", "block_end").distinct().orderBy("block").collect()
    return [(r["block"], r["block_start"], r["block_end"]) for r in rows]
