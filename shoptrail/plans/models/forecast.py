"""Hourly revenue forecast for the next week."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    make_dt_interval,
    median,
    pmod,
    sequence,
)

from shoptrail.functions.clock import instant, seconds_between
from shoptrail.functions.events import (
    is_event_type,
    line_value,
    all_not_null,
    sum_or_zero,
)
from shoptrail.plans.models import CUT_OFF
from shoptrail.schema import PURCHASE
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_events

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY
# A purchase this many weeks before the cut-off has half the weight of one right before it.
HALF_LIFE_WEEKS = 4


def _normalise_to_unit_mean(
    levels: dict[int, float], size: int, missing: float
) -> Column:
    """Return the levels at indices 0 to ``size - 1`` as an array of factors with mean 1."""
    values = [levels.get(index, missing) for index in range(size)]
    return lit([value * size / sum(values) for value in values])


def _weekly_seasonality(history: DataFrame) -> Column:
    """Return the shop-wide seasonal factor for ``hour``: hour-of-day times day-of-week factor.

    Both use purchase counts, which vary less than revenue. The day-of-week factor uses the median
    daily count so that a one-off spike or outage is not treated as a weekly pattern.
    """
    hour_of_day = pmod("hour", HOURS_PER_DAY)
    day = floor(col("hour") / HOURS_PER_DAY)
    by_hour = dict(history.groupBy(hour_of_day).agg(F.sum("purchases") + 1).collect())
    by_weekday = dict(
        history.groupBy(day.alias("day"))
        .agg(F.sum("purchases").alias("purchases"))
        .groupBy(pmod("day", DAYS_PER_WEEK))
        .agg(median("purchases"))
        .collect()
    )
    weekday_mean = sum(by_weekday.values()) / len(by_weekday) if by_weekday else 1
    hour_factor = get(
        _normalise_to_unit_mean(by_hour, HOURS_PER_DAY, missing=1),
        hour_of_day.cast("int"),
    )
    return hour_factor * get(
        _normalise_to_unit_mean(by_weekday, DAYS_PER_WEEK, weekday_mean),
        day.cast("int"),
    )


def _decay_weight(hour: Column) -> Column:
    """Return an exponential decay weight, stepped weekly to avoid biasing any hour or weekday."""
    return F.pow(2, floor(hour / HOURS_PER_WEEK) / HALF_LIFE_WEEKS)


def _total_weight_between(start: Column, end: Column) -> Column:
    def sum_weights_before(hour: Column) -> Column:
        prior_weeks_factor = HOURS_PER_WEEK / (2 ** (1 / HALF_LIFE_WEEKS) - 1)
        return _decay_weight(hour) * (prior_weeks_factor + pmod(hour, HOURS_PER_WEEK))

    return sum_weights_before(end) - sum_weights_before(start)


def _open_hour_weights_since(history: DataFrame) -> DataFrame:
    """Sum the weights of open hours from each ``hour`` with a purchase up to the cut-off.

    The shop counts as open for a week after any purchase, so a clock reset cannot add decades of
    inactivity.
    """
    hour = col("hour")
    latest_first = Window.orderBy(desc("hour"))
    end = least(lag(hour, 1, 0).over(latest_first), hour + HOURS_PER_WEEK)
    intervals = (
        history.select(hour)
        .distinct()
        .withColumn("spell", _total_weight_between(hour, end))
    )
    return intervals.select(
        hour, F.sum("spell").over(latest_first).alias("open_weight")
    )


def hourly_revenue_forecast(
    events: DataFrame, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return forecast and actual revenue per category for the 168 hours from ``cut_off``.

    The forecast is the category's exponentially weighted mean hourly revenue since its first
    purchase, scaled by shop-wide daily and weekly seasonality.
    """
    hour = col("hour")
    hour_offset = (
        seconds_between(instant(cut_off), "event_ts")
        / timedelta(hours=1).total_seconds()
    )
    hourly_sales = materialize(
        events.filter(is_event_type(PURCHASE) & all_not_null("event_ts", "category"))
        .groupBy("category", floor(hour_offset).alias("hour"))
        .agg(F.sum(line_value()).alias("revenue"), count("*").alias("purchases"))
    )
    history = hourly_sales.filter(hour < 0)
    total_weight = greatest(
        "open_weight", _total_weight_between(lit(-HOURS_PER_WEEK), lit(0))
    )
    return (
        history.groupBy("category")
        .agg(
            sum_or_zero(col("revenue") * _decay_weight(hour)).alias("sold"),
            F.min(hour).alias("hour"),
        )
        .join(_open_hour_weights_since(history), "hour")
        .select(
            "category", greatest(col("sold") / total_weight, lit(0.0)).alias("level")
        )
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .join(hourly_sales, ["category", "hour"], "left")
        .select(
            "category",
            (instant(cut_off) + make_dt_interval(hours=hour)).alias("hour_start"),
            coalesce("revenue", lit(0.0)).alias("actual_revenue"),
            (col("level") * _weekly_seasonality(history)).alias("forecast_revenue"),
        )
    )


def run_hourly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's hourly revenue for each category."""
    return hourly_revenue_forecast(read_events(spark, data_dir))
