"""Order form renewal prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    unix_date,
    when,
)

from hourbook.billing.orders import ORDER_TYPES, PER_TERM, form_terms
from hourbook.billing.tasks import deduplicate_tasks
from hourbook.functions.amounts import clamp_non_negative, zero_if_null
from hourbook.functions.dates import to_calendar_date, month_index
from hourbook.jobs import job
from hourbook.models.fitting import fit_probability
from hourbook.operators.joins import look_up
from hourbook.operators.lineage import materialise
from hourbook.sources.schemas import ORDER_FORMS, TASKS
from hourbook.sources.tables import read_table

# A form is renewed if the account's next form starts within this many days after its end date.
RENEWAL_DAYS = 31
RECENT_MONTHS = 3


def _monthly_hours_ordered() -> Column:
    hours = sum(
        clamp_non_negative(measures.hours_included) for measures in ORDER_TYPES.values()
    )
    months = greatest(month_index("end_date") - month_index("start_date") + 1, lit(1))
    return hours.cast("double") / when(
        col("hours_usage") == PER_TERM, months
    ).otherwise(1)


def build_renewal_features(forms: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each form with its account's features as of the end date, and the `renewed` label.

    Tasks, form starts and form ends are aggregated into a timeline with one row per account and day. Window functions
    over that timeline avoid joining each form to all of its account's tasks and other forms.
    """
    terms = materialise(
        form_terms(forms, F.max(_monthly_hours_ordered()).alias("ordered_hours"))
    )
    approved = tasks.dropna(subset=["account_id", "approved_at"])
    task_events = deduplicate_tasks(
        approved, "account_id", to_calendar_date("approved_at").alias("day"), "hours"
    )
    start_events = terms.select(
        "account_id",
        col("start_date").alias("day"),
        col("order_form_id").alias("started"),
    )
    end_events = terms.select(
        "account_id", col("end_date").alias("day"), col("order_form_id").alias("ended")
    )
    timeline = (
        task_events.unionByName(start_events, allowMissingColumns=True)
        .unionByName(end_events, allowMissingColumns=True)
        .groupBy("account_id", "day")
        .agg(
            count("task_id").alias("tasks"),
            F.sum(clamp_non_negative("hours")).cast("double").alias("hours"),
            count("started").alias("starts"),
            count("ended").alias("ends"),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy(unix_date("day"))
    lookback_window = account_window.rangeBetween(-30 * RECENT_MONTHS, 0)
    daily_features = timeline.select(
        "account_id",
        col("day").alias("end_date"),
        "ends",
        F.sum("tasks").over(lookback_window).alias("recent_tasks"),
        (F.sum("hours").over(lookback_window) / RECENT_MONTHS).alias("used_hours"),
        F.sum("starts").over(account_window).alias("forms_so_far"),
        (
            zero_if_null(
                F.sum("starts").over(account_window.rangeBetween(1, RENEWAL_DAYS))
            )
            > 0
        ).alias("renewed"),
    )
    return look_up(
        terms,
        daily_features.filter(col("ends") > 0).drop("ends"),
        ["account_id", "end_date"],
        "inner",
    )


def estimate_renewal(
    forms: DataFrame,
    tasks: DataFrame,
    learn_from: tuple[date, date],
    predict_for: tuple[date, date],
) -> DataFrame:
    """Train on forms ending in `learn_from` and predict the renewal probability of those ending in `predict_for`."""
    if (predict_for[0] - learn_from[1]).days < RENEWAL_DAYS:
        raise ValueError(
            "The forms to learn from must have had time to renew before the first predicted one ends."
        )
    features_df = materialise(build_renewal_features(forms, tasks))
    utilisation = least(col("used_hours") / (col("ordered_hours") + 1), lit(2.0))
    features = [
        utilisation,
        *map(log1p, ["ordered_hours", "used_hours", "recent_tasks", "forms_so_far"]),
    ]
    probability = fit_probability(
        features_df.filter(col("end_date").between(*learn_from)),
        col("renewed"),
        features,
    )
    return features_df.filter(col("end_date").between(*predict_for)).select(
        "account_id", "order_form_id", probability.alias("renewal_probability")
    )


@job
def predict_renewal(
    spark: SparkSession,
    data_dir: str,
    learn_from: tuple[date, date] = (date(2023, 10, 1), date(2024, 11, 30)),
    predict_for: tuple[date, date] = (date(2025, 1, 1), date(2025, 11, 30)),
) -> DataFrame:
    """Predict the probability that an order form is renewed within 31 days of its end date.

    Trains on forms that ended in one period and scores those that end in a later one, using account size and
    utilisation of ordered hours as features. No data from after a form's end date affects its score.
    """
    forms = read_table(spark, data_dir, ORDER_FORMS)
    tasks = read_table(spark, data_dir, TASKS)
    return estimate_renewal(forms, tasks, learn_from, predict_for)
