"""Panel cleaning: column roles, era thinning, label filters, null counts,
exact medians and median imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.sources.tables import FEATURE_PREFIX, TARGET_PREFIX


def column_roles(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """``(position, column_name, role)`` for columns in schema order: feature
    for ``feature_*`` names, target for ``target_*``, else other."""
    rows = [(i, c) for i, c in enumerate(columns)]
    df = spark.createDataFrame(rows, "position int, column_name string")
    role = (F.when(F.col("column_name").startswith(FEATURE_PREFIX), "feature")
            .when(F.col("column_name").startswith(TARGET_PREFIX), "target")
            .otherwise("other"))
    return df.withColumn("role", role)


def era_table(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(by..., era, era_no)``: one row per era, small by nature."""
    return df.select(*by, "era", "era_no").distinct()


def sample_eras(df: DataFrame, every: int = 4, by: str = "data_type") -> DataFrame:
    """Keep the rows of the 1st, (1+every)th, ... era of each ``by`` group in
    era order.  The numbering runs on the era-level table; the rows are then
    kept with a semi join against it."""
    if every < 1:
        raise ValueError("every must be at least 1")
    if every == 1:
        return df
    w = Window.partitionBy(by).orderBy("era_no", "era")
    kept = (era_table(df, [by]).withColumn("_i", F.row_number().over(w) - 1)
            .where(F.col("_i") % every == 0).select(by, "era"))
    # kept holds at most one row per era and split.
    return df.join(F.broadcast(kept), [by, "era"], "left_semi")


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose listed columns are all present."""
    for c in cols:  # Parquet scans take these filters, but not the test for NaN
        df = df.where(F.col(c).isNotNull())
    return df.na.drop(how="any", subset=list(cols))


def null_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, nulls, rows)``: one aggregate pass over the wide table."""
    aggs = [F.count_if(F.col(f).isNull()).alias(f) for f in features]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    long = wide.unpivot(["_rows"], list(features), "feature", "nulls")
    return long.select("feature", F.col("nulls").cast("bigint"),
                       F.col("_rows").cast("bigint").alias("rows"))


def feature_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Exact median of each feature's non-null values, as ``(feature, median)``.

    ``median`` keeps a value -> count map per partial aggregate, which for
    integer-level features has at most a few entries, so one pass over the
    wide table with map-side merging does the job at any row count.
    """
    aggs = [F.median(F.col(f).cast("double")).alias(f) for f in features]
    wide = df.agg(*aggs)
    return wide.unpivot([], list(features), "feature", "median")


def medians_dict(medians: DataFrame) -> dict[str, float | None]:
    """Medians to the driver: one number per feature."""
    return {r["feature"]: r["median"] for r in medians.collect()}


def filled(feature: str, median: float | None) -> Column:
    """A feature as a tinyint, its nulls replaced by the median truncated toward zero."""
    value = F.col(feature).cast("tinyint")
    return value if median is None else F.coalesce(value, F.lit(int(median)).cast("tinyint"))


def impute(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Fill each feature's nulls with its median truncated toward zero, as a
    tinyint; present values are unchanged.  One projection for all columns."""
    return df.select(*[F.col(c) if medians.get(c) is None else filled(c, medians[c]).alias(c) for c in df.columns])
