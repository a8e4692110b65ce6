"""Ranks and selections when one value or one era holds most rows."""

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from panelcast.operators import ranks, selection


@pytest.fixture(scope="module")
def rows():
    """Made-up rows of which most share one value, with nulls, an era without values and a tiny one."""
    rng = np.random.default_rng(5)
    n = 3000
    value = np.where(rng.random(n) < 0.8, 0.5, rng.integers(0, 20, n) / 20)
    frame = pd.DataFrame({"id": [f"n{i:05d}" for i in rng.permutation(n)], "era": rng.choice(["a", "b"], n, p=[0.9, 0.1]),
                          "p": np.where(rng.random(n) < 0.05, np.nan, value)})
    extra = pd.DataFrame({"id": ["x1", "x2", "y1"], "era": ["none", "none", "one"], "p": [np.nan, np.nan, 0.5]})
    return pd.concat([frame, extra], ignore_index=True)


def as_table(spark, rows):
    return spark.createDataFrame(rows.astype(object).where(rows.notna(), None), "id string, era string, p double").repartition(6)


def test_uniform_rank_numbers_a_dominant_value_in_ranges(spark, rows):
    ordered = rows.sort_values(["era", "p", "id"], na_position="last")
    place = ordered.groupby("era").cumcount() + 1
    expected = ((place - 0.5) / ordered.groupby("era")["id"].transform("size")).where(ordered["p"].notna())
    for block_rows in (50, ranks.DEFAULT_BLOCK_ROWS):
        got = ranks.uniform_rank(as_table(spark, rows), "p", block_rows=block_rows).toPandas()
        assert len(got) == len(rows)
        pd.testing.assert_series_equal(got.set_index("id")["u"].sort_index(),
                                       pd.Series(expected.to_numpy(), ordered["id"]).sort_index(),
                                       check_names=False, check_dtype=False)


def test_no_task_numbers_most_rows_of_a_dominant_value(spark, rows):
    frame = as_table(spark, rows.assign(p=0.5))
    numbered = ranks._numbered_ties(frame, ["p"], "id", "place", 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # small partitions would be merged
    try:
        largest = max(len(part) for part in numbered.rdd.glom().collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r["place"] for r in numbered.collect()) == list(range(1, len(rows) + 1))
    assert largest < len(rows) / 2


def test_no_task_ranks_most_rows_of_a_value_whose_ties_share_a_place(spark, rows):
    frame = as_table(spark, rows.assign(p=0.5))
    ranked = ranks.with_rank(frame, "p", block_rows=50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # small partitions would be merged
    try:
        largest = max(len(part) for part in ranked.rdd.glom().collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r["_rank"], r["_n"]) for r in ranked.collect()} == {((len(rows) + 1) / 2, len(rows))}
    assert largest < len(rows) / 2


def test_average_ranks_are_the_same_in_small_blocks(spark, rows):
    expected = rows.set_index("id").groupby("era")["p"].rank().sort_index()
    for block_rows in (20, ranks.DEFAULT_BLOCK_ROWS):
        got = ranks.with_rank(as_table(spark, rows), "p", "era", block_rows=block_rows).toPandas()
        pd.testing.assert_series_equal(got.set_index("id")["_rank"].sort_index(), expected, check_names=False)


@pytest.mark.parametrize("k", [7, 1200])
def test_top_bottom_takes_ties_in_order_of_id(spark, rows, k):
    present = rows.dropna().sort_values(["era", "p", "id"])
    expected = {("bottom", i) for i in present.groupby("era").head(k)["id"]}
    expected |= {("top", i) for i in present.groupby("era").tail(k)["id"]}
    got = selection.top_bottom(as_table(spark, rows), "p", k).collect()
    assert len(got) == len(expected)
    assert {(r["side"], r["id"]) for r in got} == expected


def test_top_bottom_limits_rows_before_the_shuffle(spark, rows):
    plan = selection.top_bottom(as_table(spark, rows), "p", 7)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 4


def test_values_are_ranked_without_their_rows(spark):
    values = [3.0, 1.0, 1.0, 2.0, 2.0, 2.0, 9.0, None]  # made up for this test
    table = spark.createDataFrame([(e, v, 1.0) for e in ("a", "b") for v in values], "era string, v double, y double")
    stats = spark.createDataFrame([("a", 1.0, 9.0, 7), ("b", 1.0, 9.0, 7)], "era string, _lo double, _hi double, _n bigint")
    for block_rows in (2, 100):
        got = ranks.ranked_values(table, "v", ["era"], stats, [F.sum("y").alias("y")], block_rows).where("era = 'b'").collect()
        assert sorted((r["v"], r["_rank"], r["_cnt"], r["y"]) for r in got) == [
            (1.0, 1.5, 2, 2.0), (2.0, 4.0, 3, 3.0), (3.0, 6.0, 1, 1.0), (9.0, 7.0, 1, 1.0)]
