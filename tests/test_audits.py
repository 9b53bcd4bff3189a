"""Audits of decisions and the profile that grows by day."""

import numpy as np
import pandas as pd
import pytest

from cardwise.operators.daily import DAY, DailyProfile
from cardwise.plans import audits, profiling
from cardwise.plans.inputs import transactions
from cardwise.plans.sql import statement
from cardwise.session import scratch_path
from tests.compare import assert_same


@pytest.mark.parametrize("job", [audits.policy_compliance_audit, audits.fraud_loss_report, audits.audit_served_scores])
def test_audit_matches_statement(spark, sf_mid, odd_dir, job):
    for data_dir in (sf_mid, odd_dir):
        assert_same(job(spark, data_dir), statement(job.__name__), data_dir, abs_=1e-6)


def test_rolling_profile_is_close_to_exact(spark, sf_mid):
    txn = transactions(spark, sf_mid).select("TransactionDT", "isFraud", "card1", "TransactionAmt").toPandas()
    txn["day"] = txn["TransactionDT"] // DAY
    got = profiling.rolling_profile(spark, sf_mid).toPandas().set_index("day")
    assert set(got.index) == set(txn["day"])
    for day, row in got.iterrows():
        own = txn[(txn["day"] > day - 28) & (txn["day"] <= day)]
        assert row.transactions == len(own) and abs(row.fraud_rate - own["isFraud"].mean()) < 1e-12
        assert abs(row.active_cards - own["card1"].nunique()) <= max(2, 0.05 * own["card1"].nunique())
        amounts = np.sort(own["TransactionAmt"].dropna())
        for q, value in ((0.5, row.median_amount), (0.95, row.p95_amount)):
            low, high = np.searchsorted(amounts, value, "left") + 1, np.searchsorted(amounts, value, "right")
            assert low <= high, "not an amount of the window"
            allowed = max(1, 0.01 * len(amounts))
            assert low - allowed <= q * len(amounts) <= high + allowed


def test_new_days_are_added_without_old_ones(spark):
    rows = pd.DataFrame({"TransactionDT": [10, DAY, DAY + 5, 3 * DAY], "isFraud": [1, 0, 0, 1], "card1": [1, 1, 2, 3], "TransactionAmt": [5.0, float("nan"), 7.0, 9.0]})
    txn, profile = spark.createDataFrame(rows), DailyProfile(scratch_path(spark, "daily"))
    profile.add_days(txn, through=1)
    before = {r.day: r for r in profile.rolling(spark).collect()}
    # Without the old transactions the old days stay as they are.
    profile.add_days(txn.where(f"TransactionDT >= {2 * DAY}"))
    profile.add_days(txn)
    after = {r.day: r for r in profile.rolling(spark).collect()}
    assert sorted(after) == [0, 1, 3] and {d: after[d] for d in before} == before
    assert (after[3].transactions, after[3].fraud_rate, after[3].active_cards, after[3].median_amount) == (4, 0.5, 3, 7.0)
    assert profile.rolling(spark, days=1).where("day = 3").first().transactions == 1
