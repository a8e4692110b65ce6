"""Readers for the tournament tables: panel, predictions, live rounds.

Each reader selects only the columns it is asked for and applies literal
filters before any shuffle, so Parquet column pruning and predicate pushdown
reach the scan.  The panel may contain exact copies of a row (same id, same
values); they are collapsed with one shuffle keyed on ``id``, which later
``id`` joins reuse.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.stats import era_number

PANEL = "panel_rows"
EXAMPLE = "example_preds"
BENCHMARKS = "model_preds"
LIVE = "live_rows"
ROUND_SCORES = "round_scores"
RUN_FILES = "run_files"
CATALOGS = "dataset_catalogs"

FEATURE_PREFIX = "feature_"
TARGET_PREFIX = "target_"
MAIN_TARGET = "target_main_20"
BASELINE = "example_preds"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the dataset folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def feature_columns(df: DataFrame) -> list[str]:
    """Feature columns in schema order (case-sensitive prefix match)."""
    return [c for c in df.columns if c.startswith(FEATURE_PREFIX)]


def target_columns(df: DataFrame) -> list[str]:
    """Target columns in schema order (case-sensitive prefix match)."""
    return [c for c in df.columns if c.startswith(TARGET_PREFIX)]


def panel_schema_columns(spark: SparkSession, root: str) -> list[str]:
    """Column names of the panel, read from the Parquet footer only."""
    return read_table(spark, root, PANEL).columns


def panel(spark: SparkSession, root: str, columns: Sequence[str] | None = None,
          splits: Iterable[str] | None = None, unique: bool = True) -> DataFrame:
    """Panel rows, one per id, with ``id``, ``era``, ``data_type`` and ``era_no``.

    ``columns`` lists extra columns to keep (all columns when None);
    ``splits`` keeps only those ``data_type`` values, pushed to the scan.
    Without ``unique``, exported copies of a row stay in: enough for listing
    eras, and for filters that :func:`dedupe_ids` follows.
    """
    raw = read_table(spark, root, PANEL)
    keep = ["id", "era", "data_type"]
    extra = [c for c in (raw.columns if columns is None else columns) if c not in keep]
    df = raw.select(*keep, *extra)
    if splits is not None:
        df = df.where(F.col("data_type").isin(list(splits)))
    return (dedupe_ids(df) if unique else df).withColumn("era_no", era_number(F.col("era")))


def dedupe_ids(df: DataFrame) -> DataFrame:
    """Keep one row per id; rows sharing an id are exact copies.

    The rows are sorted by id, as joins on it need them anyway.  An aggregate with a function
    for each of many columns takes several times as long."""
    earlier = F.lag(F.lit(1)).over(Window.partitionBy("id").orderBy("id"))
    return df.withColumn("_earlier", earlier).where(F.col("_earlier").isNull()).drop("_earlier")


def benchmarks(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Benchmark model predictions keyed by id (``era`` kept)."""
    raw = read_table(spark, root, BENCHMARKS)
    cols = [c for c in raw.columns if c not in ("id", "era")] if columns is None else list(columns)
    return raw.select("id", "era", *cols)


def benchmark_names(spark: SparkSession, root: str) -> list[str]:
    return [c for c in read_table(spark, root, BENCHMARKS).columns if c not in ("id", "era")]


def example_predictions(spark: SparkSession, root: str, name: str = BASELINE) -> DataFrame:
    """Baseline predictions as ``(id, <name>)``."""
    return read_table(spark, root, EXAMPLE).select("id", F.col("prediction").alias(name))


def attach(df: DataFrame, other: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Left join ``other``'s columns on ``id``: unmatched rows get null and
    rows of ``other`` without a match are dropped."""
    cols = [c for c in other.columns if c not in df.columns and c != "id"] if cols is None else list(cols)
    return df.join(other.select("id", *cols), "id", "left")


def validation_frame(spark: SparkSession, root: str, preds: Sequence[str] | None,
                     target: str = MAIN_TARGET, extra: Sequence[str] = (),
                     baseline: bool = False, splits: Iterable[str] = ("validation",)) -> DataFrame:
    """Validation panel rows (one per id) with benchmark columns attached.

    ``preds`` names benchmark columns (None for all); ``baseline`` also
    attaches the example predictions as ``example_preds``.
    """
    names = benchmark_names(spark, root) if preds is None else list(preds)
    cols = [target, *[c for c in extra if c != target]]
    df = panel(spark, root, cols, splits=splits)
    if names:
        df = attach(df, benchmarks(spark, root, names).drop("era"), names)
    if baseline:
        df = attach(df, example_predictions(spark, root))
    return df


def live_rows(spark: SparkSession, root: str, round_no: int | None = None) -> DataFrame:
    """Live rows as they arrived, optionally of one round (pushed to the scan)."""
    df = read_table(spark, root, LIVE)
    if round_no is not None:
        df = df.where(F.col("round_no") == F.lit(round_no))
    return df
