"""Predict from SCD2 history which active users are likely to be deleted soon."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log1p,
    max_by,
    when,
)

from varve.execution import cached, checkpoint_to_shared_dir, run_concurrently
from varve.functions.times import epoch_seconds, instant
from varve.operators.joins import lookup_join
from varve.plans.dimensions import is_live
from varve.sources.literals import create_literal_df
from varve.sources.locations import Location

log = logging.getLogger(__name__)

HORIZON = timedelta(days=14)

# Smooth each partner's deletion rate towards the global rate, as if it had this many extra average users.
_PRIOR_USERS = 20
# Floating-point sums depend on summation order, so round risk scores to keep reruns reproducible.
_RISK_DECIMALS = 6


@dataclass(frozen=True)
class Backtest:
    """Scores at the test cutoff, with the ROC AUC of the model and of the per-partner baseline."""

    scores: DataFrame
    model_auc: float
    baseline_auc: float


def users_at_cutoffs(history_df: DataFrame, *cutoffs: datetime) -> DataFrame:
    """Return point-in-time features for the users active at each cutoff, labelled by deletion within the horizon."""
    valid_from = col("valid_from")
    cutoff = col("cut")
    pre_cutoff_start = when(valid_from < cutoff, valid_from)
    return (
        history_df.withColumn("cut", explode(array(*map(instant, cutoffs))))
        .where(valid_from < cutoff + HORIZON)
        .groupBy("cut", "user_id")
        .agg(
            max_by(is_live(), pre_cutoff_start).alias("is_live"),
            max_by("partner_id", pre_cutoff_start).alias("partner_id"),
            count(pre_cutoff_start).alias("versions"),
            (
                (epoch_seconds(cutoff) - epoch_seconds(F.max(pre_cutoff_start)))
                / 86_400
            ).alias("idle_days"),
            bool_or((valid_from >= cutoff) & ~is_live()).alias("was_deleted"),
        )
        .where("is_live")
        .withColumn("partner", coalesce(col("partner_id").cast("string"), lit("none")))
    )


def train(users_df: DataFrame, model_dir: Location) -> None:
    """Fit a logistic regression on the partner's deletion rate and the user's activity, and save it."""
    partners_df = users_df.groupBy("partner").agg(
        count("*").alias("users"), count_if("was_deleted").alias("deleted")
    )
    partners_df.write.mode("overwrite").parquet((model_dir / "partners").path)

    examples_df = _with_features(users_df, model_dir).select(
        "features", col("was_deleted").cast("double").alias("label")
    )
    # One all-zero example per label keeps the fit well-defined when the history has no deletes or no users.
    synthetic_df = create_literal_df(
        users_df.sparkSession,
        [([0] * 3, 0), ([0] * 3, 1)],
        "features array<double>, label double",
    )
    with cached(
        examples_df.union(synthetic_df).withColumn(
            "features", array_to_vector("features")
        )
    ) as training_df:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, tol=1e-9
        ).fit(training_df)
    model.write().overwrite().save((model_dir / "regression").path)


def score(users_df: DataFrame, model_dir: Location) -> DataFrame:
    """Add the saved model's ``risk`` score to each user, and the partner's unsmoothed deletion rate as ``baseline``."""
    model = GeneralizedLinearRegressionModel.load((model_dir / "regression").path)
    predictions_df = model.transform(
        _with_features(users_df, model_dir).withColumn(
            "features", array_to_vector("features")
        )
    )
    return predictions_df.select(
        *users_df.columns,
        F.round("prediction", _RISK_DECIMALS).alias("risk"),
        "baseline",
    )


def backtest(
    history_df: DataFrame,
    train_cutoff: datetime,
    test_cutoff: datetime,
    model_dir: Location,
) -> Backtest:
    """Train at one cutoff and score at another, at least ``HORIZON`` later to prevent label leakage.

    The model is saved in ``model_dir``, along with a report of the model and baseline ROC AUC.
    """
    if train_cutoff + HORIZON > test_cutoff:
        raise ValueError(f"the cuts must be at least {HORIZON.days} days apart")
    with cached(users_at_cutoffs(history_df, train_cutoff, test_cutoff)) as users_df:
        train(users_df.where(col("cut") == instant(train_cutoff)), model_dir)
        scores_df = checkpoint_to_shared_dir(
            score(users_df.where(col("cut") == instant(test_cutoff)), model_dir)
        )
    aucs = run_concurrently(
        model_dir.spark,
        *(partial(_area_under_roc, scores_df, name) for name in ("risk", "baseline")),
    )
    log.info("area under the ROC curve: model %.4f, baseline %.4f", *aucs)
    report_df = create_literal_df(
        model_dir.spark, [aucs], "model_auc double, baseline_auc double"
    )
    report_df.write.mode("overwrite").json((model_dir / "report").path)
    return Backtest(scores_df, *aucs)


def _with_features(users_df: DataFrame, model_dir: Location) -> DataFrame:
    partners_df = model_dir.spark.read.parquet((model_dir / "partners").path)
    total_users, total_deleted = (
        partners_df.agg(F.sum("users"), F.sum("deleted")).fillna(0).first()
    )
    prior = (total_deleted + 1) / (total_users + 2)
    smoothed_rate = coalesce(
        (col("deleted") + _PRIOR_USERS * prior) / (col("users") + _PRIOR_USERS),
        lit(prior),
    )
    return lookup_join(users_df, partners_df, ["partner"], "left").withColumns(
        {
            "features": array(
                _log_odds(smoothed_rate) - _log_odds(lit(prior)),
                F.log("versions"),
                log1p("idle_days"),
            ),
            "baseline": coalesce(
                col("deleted") / col("users"), lit(total_deleted / max(1, total_users))
            ),
        }
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _area_under_roc(scores_df: DataFrame, name: str) -> float:
    labelled_df = scores_df.select(
        name, col("was_deleted").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol=name, numBins=0).evaluate(
        labelled_df
    )
