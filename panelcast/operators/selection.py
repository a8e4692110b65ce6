"""Top-k style selections: newest benchmark per target and the k lowest and
highest rows of each era."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Known dataset versions of benchmark names, oldest first; any other version
# sorts after all of these.
VERSION_ORDER = ["v4", "v41", "v42", "v43"]
BENCHMARK_PATTERN = r"^(v[0-9]{1,2})_lgbm_([a-z]+)(20|60)$"
#: Parts of a group in which a large selection is made first.
SLICES = 256


def latest_benchmarks(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """``(target, horizon, version, column_name)``: per target and horizon the
    benchmark column of the newest known version (then unknown versions,
    then by name).  Works on the list of column names."""
    df = spark.createDataFrame([(n,) for n in names], "column_name string")
    pat = BENCHMARK_PATTERN
    parsed = df.select(
        "column_name",
        F.regexp_extract("column_name", pat, 1).alias("version"),
        F.regexp_extract("column_name", pat, 2).alias("target"),
        F.regexp_extract("column_name", pat, 3).alias("_h"),
    ).where(F.col("column_name").rlike(pat))
    known = F.array(*[F.lit(v) for v in VERSION_ORDER])
    pos = F.array_position(known, F.col("version"))
    order = F.when(pos > 0, F.lit(len(VERSION_ORDER)) - pos).otherwise(F.lit(len(VERSION_ORDER)))
    # Name-level table: one row per benchmark column.
    w = Window.partitionBy("target", "_h").orderBy(order, "column_name")
    return (parsed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("target", F.col("_h").cast("int").alias("horizon"), "version", "column_name"))


def first_rows(df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The ``k`` first rows of each group in the given order.

    Spark applies such a limit in each task before it shuffles, so a group sends at
    most ``k`` rows per task, but only up to a configured ``k``.  Larger selections are
    first made within slices of the group.
    """
    def limited(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")

    if k > int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(SLICES)))
        df = limited(sliced, [*group, "_slice"]).drop("_slice")
    return limited(df, group)


def top_bottom(df: DataFrame, value: str, k: int = 200, group: str | Sequence[str] = "era",
               tie_col: str = "id") -> DataFrame:
    """The ``k`` lowest (side ``bottom``) and ``k`` highest (side ``top``)
    non-null rows of each group, ordered by value then ``tie_col``.  Rows in
    both tails appear once per side."""
    g = [group] if isinstance(group, str) else list(group)
    present = df.where(F.col(value).isNotNull())
    bottom = first_rows(present, k, g, [F.col(value).asc(), F.col(tie_col).asc()])
    top = first_rows(present, k, g, [F.col(value).desc(), F.col(tie_col).desc()])
    return bottom.withColumn("side", F.lit("bottom")).unionByName(top.withColumn("side", F.lit("top")))
