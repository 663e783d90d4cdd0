"""Forecast daily message counts per channel from a linear trend and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    lit,
    regr_sxx,
    regr_sxy,
    sequence,
    try_divide,
    unix_date,
    weekday,
)

WEEKS_AHEAD = 2
MIN_DAYS = 28


def forecast_daily_series(series: DataFrame, weeks: int = WEEKS_AHEAD) -> DataFrame:
    """Forecast `weeks` weeks ahead for each gap-free series of at least `MIN_DAYS` days.

    Each series gets one slope and an intercept per weekday. Least squares has a closed form here:
    each weekday's line passes through that weekday's mean, and the shared slope is the pooled
    covariance divided by the pooled variance. All channels are therefore fitted in a single
    aggregation, which produces seven rows per channel.
    """
    day_number = unix_date("day")
    weekday_stats = series.groupBy("channel_name", weekday("day")).agg(
        count("*").alias("days"),
        F.max("day").alias("last_day"),
        avg(day_number).alias("mean_day"),
        avg("messages").alias("mean_messages"),
        regr_sxy("messages", day_number).alias("covariation"),
        regr_sxx("messages", day_number).alias("variation"),
    )
    window = Window.partitionBy("channel_name")
    slope = try_divide(
        F.sum("covariation").over(window), F.sum("variation").over(window)
    )
    prediction = col("mean_messages") + col("slope") * (day_number - col("mean_day"))
    return (
        weekday_stats.withColumns(
            {"slope": slope, "length": F.sum("days").over(window)}
        )
        .filter(col("length") >= MIN_DAYS)
        .withColumn("weeks_later", explode(sequence(lit(1), lit(weeks))))
        .withColumn("day", date_add("last_day", 7 * col("weeks_later")))
        .select("channel_name", "day", prediction.alias("forecast"), "slope")
    )
