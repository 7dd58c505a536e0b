"""Forecast daily fee line counts per department as a recent level times weekday seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.operators.reports import build_department_calendar
from feeledger.sources.scratch import materialize

# Exponential decay half-lives in days. The level adapts quickly and the seasonality slowly.
LEVEL_HALF_LIFE = 42
PATTERN_HALF_LIFE = 365


def department_workload_forecast(
    ledger: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Backtest on the ledger's last ``horizon_days``, returning forecasts alongside actuals."""
    calendar = materialize(build_department_calendar(ledger))
    max_date = calendar.select(F.max("work_date")).scalar()
    daily_counts = calendar.withColumn(
        "age", F.datediff(max_date, "work_date") - horizon_days
    )
    train = daily_counts.filter("age >= 0")
    test = daily_counts.filter("age < 0")
    # Weekdays missing from the training data default to a factor of 1 (an average day).
    return test.join(fit_weekly_model(train), "department").selectExpr(
        "work_date",
        "department",
        "line_count AS actual_lines",
        "level * nvl(factors[weekday(work_date)], 1) AS forecast_lines",
    )


def fit_weekly_model(daily_counts: DataFrame) -> DataFrame:
    """Fit each department's ``level`` and weekday ``factors``, down-weighting days by ``age``."""
    weekday_sums = daily_counts.groupBy(
        "department", F.weekday("work_date").alias("weekday")
    ).agg(
        _decayed_sum(F.col("line_count"), PATTERN_HALF_LIFE).alias("lines"),
        _decayed_sum(F.lit(1), PATTERN_HALF_LIFE).alias("days"),
        _decayed_sum(F.col("line_count"), LEVEL_HALF_LIFE).alias("recent_lines"),
        _decayed_sum(F.lit(1), LEVEL_HALF_LIFE).alias("recent_days"),
    )
    department_window = Window.partitionBy("department")
    daily_mean = F.sum("lines").over(department_window) / F.sum("days").over(
        department_window
    )
    seasonal_factor = F.try_divide(F.col("lines") / F.col("days"), daily_mean)
    return (
        weekday_sums.withColumn("factor", seasonal_factor)
        .groupBy("department")
        .agg(
            F.expr(
                "nvl(try_divide(sum(recent_lines), sum(recent_days * factor)), 0) AS level"
            ),
            F.map_from_entries(F.collect_list(F.struct("weekday", "factor"))).alias(
                "factors"
            ),
        )
    )


def _decayed_sum(value: Column, half_life: int) -> Column:
    return F.sum(value * F.pow(0.5, F.col("age") / half_life))
