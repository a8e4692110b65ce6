"""Feature correlations against NumPy, on numbers made up for these tests."""

import numpy as np
import pandas as pd

from panelcast.operators import exposure


def test_correlations_use_the_rows_that_have_both(spark):
    rng = np.random.default_rng(2)
    table = pd.DataFrame({"era": np.repeat(["0001", "0002"], 60), "f": rng.integers(0, 5, 120).astype(float),
                          "g": np.where(np.arange(120) < 60, 3.0, rng.integers(0, 5, 120)), "p": rng.normal(size=120), "q": 0.1})
    table.loc[table.index % 7 == 0, "f"] = None
    table.loc[table.index % 5 == 0, "p"] = None
    rows = spark.createDataFrame(table.astype(object).where(table.notna(), None), "era string, f double, g double, p double, q double")
    found = exposure.model_feature_correlations(rows.repartition(5), ["p", "q"], ["f", "g"])
    # Only moments are shuffled, never rows.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInPandas") > plan.index("hashpartitioning(model")
    got = found.toPandas().set_index(["model", "era"])
    for era, own in table.groupby("era"):
        assert got.loc[("q", era)].isna().all()
        assert np.isclose(got.loc[("p", era), "f"], own["p"].corr(own["f"]))
    assert np.isnan(got.loc[("p", "0001"), "g"]) and np.isclose(got.loc[("p", "0002"), "g"], table[60:]["p"].corr(table[60:]["g"]))
