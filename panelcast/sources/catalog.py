"""Feature catalogs: named feature sets and target lists per dataset version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources import tables as T

CATALOG_SCHEMA = ("feature_sets map<string, array<string>>, "
                  "feature_stats map<string, string>, targets array<string>")


def parsed_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """``(version, feature_sets, feature_stats, targets)`` parsed from JSON."""
    raw = T.read_table(spark, root, T.CATALOGS)
    parsed = raw.select("version", F.from_json("body", CATALOG_SCHEMA).alias("c"))
    return parsed.select("version", "c.feature_sets", "c.feature_stats", "c.targets")


def catalog_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per (version, feature_set, position, feature), position from 0."""
    c = parsed_catalogs(spark, root)
    sets = c.select("version", F.explode("feature_sets").alias("feature_set", "features"))
    return sets.select("version", "feature_set",
                       F.posexplode("features").alias("position", "feature"))


def catalog_targets(spark: SparkSession, root: str) -> DataFrame:
    """One row per (version, position, target); none for a version without targets."""
    c = parsed_catalogs(spark, root)
    return c.select("version", F.posexplode("targets").alias("position", "target"))


def feature_set(spark: SparkSession, root: str, version: str, name: str | None) -> list[str]:
    """The features of a named set, in catalog order.

    ``None`` means all features: the ``all`` set, else the keys of
    ``feature_stats``.  An unknown version or set raises ``ValueError``.
    Feature lists are model-sized, so they are collected to the driver.
    """
    rows = parsed_catalogs(spark, root).where(F.col("version") == version).collect()
    if not rows:
        raise ValueError(f"unknown dataset version {version!r}")
    sets = rows[0]["feature_sets"] or {}
    if name is None:
        if "all" in sets:
            return list(sets["all"])
        return sorted((rows[0]["feature_stats"] or {}).keys())
    if name not in sets:
        raise ValueError(f"unknown feature set {name!r} in version {version!r}")
    return list(sets[name])


def available_features(spark: SparkSession, root: str, version: str, name: str | None,
                       columns: list[str]) -> list[str]:
    """The set's features that exist in ``columns``, in catalog order, once each."""
    have = set(columns)
    seen: list[str] = []
    for f in feature_set(spark, root, version, name):
        if f in have and f not in seen:
            seen.append(f)
    return seen
