"""Forecasts of monthly hours per account."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expm1,
    lit,
    log1p,
    rint,
    when,
)

from hourbook.billing.tasks import deduplicate_tasks, is_chargeable
from hourbook.functions.amounts import clamp_non_negative, zero_if_null
from hourbook.functions.dates import month_index, month_start, day_start_literal
from hourbook.jobs import job
from hourbook.models.fitting import ROUNDING_DIGITS
from hourbook.operators.joins import never_broadcast
from hourbook.operators.lineage import materialise
from hourbook.sources.schemas import ORDER_FORMS, TASKS
from hourbook.sources.tables import read_table

MONTHS_AHEAD = 3
# An account is active if it had work within this many months before the forecast origin.
ACTIVE_MONTHS = 3
# Exponential decay for an account's level: each month's weight relative to the following month.
DECAY = 0.85
# Backtest origins, in months before the cutoff, used to estimate forecast error.
BACKTEST_OFFSETS = (3, 6, 9, 12)
# A calibration factor fitted on this many backtest months is shrunk halfway towards 1; larger samples shrink less.
SHRINKAGE_MONTHS = 10

_CALIBRATION_KEYS = ["cover", "worked_last_month"]


def _explode_forecast_origins(
    df: DataFrame, cutoff: date, event_date: Column
) -> DataFrame:
    """Replicate each row for every forecast `origin` (cutoff or backtest) that is later than its `event_date`."""
    origins = array(
        *(add_months(lit(cutoff), -months) for months in (0, *BACKTEST_OFFSETS))
    )
    return df.withColumn("origin", explode(origins)).filter(event_date < col("origin"))


def _build_forecast_features(
    history: DataFrame, forms: DataFrame, cutoff: date
) -> DataFrame:
    """Return the smoothed `level` of hours and the calibration keys per origin, active account and forecast month."""
    lag_months = month_index("origin") - month_index("month")
    total_weight = (1 - F.pow(lit(DECAY), F.max(lag_months))) / (1 - DECAY)
    levels = (
        _explode_forecast_origins(history, cutoff, col("month"))
        .groupBy("account_id", "origin")
        .agg(
            (
                F.sum(col("hours") * F.pow(lit(DECAY), lag_months - 1)) / total_weight
            ).alias("level"),
            F.min(lag_months).alias("months_since_work"),
        )
        .filter(col("months_since_work") <= ACTIVE_MONTHS)
    )
    coverage_ends = (
        _explode_forecast_origins(forms, cutoff, col("start_date"))
        .groupBy("account_id", "origin")
        .agg(F.max("end_date").alias("covered_until"))
    )
    covered_until = col("covered_until")
    coverage_status = (
        when(covered_until.isNull(), "never")
        .when(covered_until >= col("month"), "covered")
        .when(covered_until >= add_months("origin", -1), "up for renewal")
        .otherwise("lapsed")
    )
    return (
        levels.join(never_broadcast(coverage_ends), ["account_id", "origin"], "left")
        .withColumn(
            "month",
            explode(
                array(*(add_months("origin", offset) for offset in range(MONTHS_AHEAD)))
            ),
        )
        .withColumns(
            {
                "cover": coverage_status,
                "worked_last_month": col("months_since_work") == 1,
            }
        )
    )


def _fit_calibration_factors(backtests: DataFrame) -> DataFrame:
    """Fit the level multiplier that minimises absolute error in each calibration group: the weighted median ratio.

    Factors based on fewer months are shrunk further towards 1. Ratios are bucketed on a log scale, so a window
    partition holds at most a few thousand rows however large the ratios are.
    """
    ratio = expm1(rint(log1p(zero_if_null("hours") / col("level")) * 200) / 200)
    shrinkage_weight = F.max("months") / (F.max("months") + SHRINKAGE_MONTHS)
    group_window = Window.partitionBy(*_CALIBRATION_KEYS)
    return (
        backtests.filter(col("level") > 0)
        .groupBy(*_CALIBRATION_KEYS, ratio.alias("ratio"))
        .agg(F.sum("level").alias("weight"), count("*").alias("months"))
        .withColumn(
            "share",
            F.sum("weight").over(group_window.orderBy("ratio"))
            / F.sum("weight").over(group_window),
        )
        .withColumn("months", F.sum("months").over(group_window))
        .filter(col("share") >= 0.5)
        .groupBy(*_CALIBRATION_KEYS)
        .agg((1 + shrinkage_weight * (F.min("ratio") - 1)).alias("factor"))
    )


def forecast_hours(tasks: DataFrame, forms: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each active account's hours for the three months from `cutoff`, using only earlier data.

    The forecast is the account's smoothed monthly level times a calibration factor. The factor is fitted on the
    previous year's backtests for accounts in the same calibration group, such as those with an expiring order form.
    """
    if cutoff.day != 1:
        raise ValueError(
            f"A forecast starts on the first day of a month, not on {cutoff}."
        )
    approved = tasks.filter(
        is_chargeable() & (col("approved_at") < day_start_literal(cutoff))
    ).dropna(subset="account_id")
    history = materialise(
        deduplicate_tasks(
            approved, "account_id", month_start("approved_at").alias("month"), "hours"
        )
        .groupBy("account_id", "month")
        .agg(clamp_non_negative(F.sum("hours")).cast("double").alias("hours"))
    )
    features_df = materialise(_build_forecast_features(history, forms, cutoff))
    is_current = col("origin") == lit(cutoff)
    factors = _fit_calibration_factors(
        features_df.filter(~is_current).join(history, ["account_id", "month"], "left")
    )
    forecast = F.round(col("level") * coalesce("factor", lit(1.0)), ROUNDING_DIGITS)
    # Safe to broadcast: at most eight rows (four coverage statuses, with or without work last month).
    with_factors = features_df.filter(is_current).join(
        broadcast(factors), _CALIBRATION_KEYS, "left"
    )
    return with_factors.select("account_id", "month", forecast.alias("forecast_hours"))


@job
def forecast_account_hours(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Forecast each active account's chargeable hours for the three months from the cutoff.

    An account is active if it had work approved in the preceding three months. Only tasks approved and forms started
    before the cutoff are used, so an earlier cutoff gives a backtest without data leakage.
    """
    return forecast_hours(
        read_table(spark, data_dir, TASKS),
        read_table(spark, data_dir, ORDER_FORMS),
        cutoff,
    )
