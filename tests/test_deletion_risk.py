"""Tests for the deletion risk model, evaluated on held-out users and weeks."""

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, day, landed, landing, to_tuples
from varve.functions.times import instant
from varve.plans.deletion_risk import backtest
from varve.plans.dimensions import type2_rows
from varve.plans.staging import staged_changes
from varve.queries.common import user_history


def roc_auc(scores) -> float:
    ranks = scores["risk"].rank()
    labels = scores["was_deleted"]
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_model_meets_baseline_auc_without_data_leakage(spark, test_data, folder):
    history_df = user_history(spark, str(test_data / "sf0.1")).checkpoint()
    result = backtest(history_df, day(6), day(20), folder / "all")
    assert result.model_auc == pytest.approx(
        roc_auc(result.scores.select("risk", "was_deleted").toPandas())
    )
    assert result.model_auc >= result.baseline_auc - 0.02 > 0.5
    report_df = spark.read.json((folder / "all" / "report").path).select(
        "model_auc", "baseline_auc"
    )
    assert to_tuples(report_df) == [(result.model_auc, result.baseline_auc)]

    as_of_result = backtest(
        history_df.where(col("valid_from") < instant(day(20))),
        day(6),
        day(20),
        folder / "blind",
    )
    assert_same_rows(
        as_of_result.scores.select("user_id", "risk"),
        result.scores.select("user_id", "risk"),
    )


def test_rejects_cutoffs_closer_than_prediction_horizon(spark, folder):
    with pytest.raises(ValueError, match="14 days"):
        backtest(spark.range(0), day(6), day(19), folder)


@pytest.mark.parametrize("deleted", [0, 20, 40], ids=["none", "one_partner", "all"])
def test_single_class_or_perfectly_separable_labels_yield_valid_scores(
    spark, folder, deleted
):
    signups = [
        landed(i, f"user-{i}", 1 if i < 40 else 10, partner=i // 20 % 2)
        for i in range(80)
    ]
    deletes = [landed(100 + i, f"user-{i}", 7, kind="D") for i in range(deleted)]
    history_df = type2_rows(staged_changes(landing(spark, *signups, *deletes)))
    new_user_scores_df = backtest(history_df, day(6), day(20), folder).scores.where(
        "idle_days = 10"
    )
    risk_by_partner = dict(to_tuples(new_user_scores_df.select("partner_id", "risk")))
    assert 0 <= risk_by_partner[1] <= risk_by_partner[0] <= 1
    assert (risk_by_partner[1] < risk_by_partner[0]) == (deleted == 20)
