"""The distributed ranking against a single-machine sort."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cardwise.operators.rank import grouped_exact_quantiles, ordered_positions


def _frame(spark, n=5000, seed=3):
    rng = np.random.default_rng(seed)
    # Many repeated keys so ties must be broken by the id column.
    pdf = pd.DataFrame({"id": np.arange(n), "k": rng.integers(0, 50, n), "v": rng.integers(0, 10, n).astype(float)})
    return spark.createDataFrame(pdf), pdf


def test_positions_sums_and_previous_values(spark):
    df, pdf = _frame(spark)
    got = ordered_positions(df, ["k", "id"], sum_cols=["v"], prev_cols=["v"], total_col="n", num_partitions=7).toPandas()
    want = pdf.sort_values(["k", "id"]).reset_index(drop=True)
    want["position"] = np.arange(len(want))
    want["cum_v"] = want["v"].cumsum()
    want["prev_v"] = want["v"].shift(1)
    merged = got.merge(want, on="id", suffixes=("", "_w"))
    assert (merged["position"] == merged["position_w"]).all()
    assert np.allclose(merged["cum_v"], merged["cum_v_w"])
    assert merged["prev_v"].equals(merged["prev_v_w"]) or np.allclose(merged["prev_v"].fillna(-1), merged["prev_v_w"].fillna(-1))
    assert (merged["n"] == len(pdf)).all() and (merged["total_v"] == pdf["v"].sum()).all()


def test_descending_positions(spark):
    df, pdf = _frame(spark, n=800)
    got = ordered_positions(df, ["k", "id"], descending=True, num_partitions=5).toPandas().set_index("id")["position"]
    want = pdf.sort_values(["k", "id"], ascending=False).reset_index(drop=True)
    assert all(got[i] == p for p, i in enumerate(want["id"]))


def test_grouped_quantiles_match_numpy(spark):
    df, pdf = _frame(spark, n=3000)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = grouped_exact_quantiles(df.withColumn("g", F.col("k") % 3), "v", probs, group_cols=["g"]).toPandas()
    pdf["g"] = pdf["k"] % 3
    for r in got.itertuples():
        values = pdf.loc[pdf["g"] == r.g, "v"].to_numpy()
        for i, q in enumerate(probs):
            assert abs(getattr(r, f"q_{i}") - np.quantile(values, q)) < 1e-9
