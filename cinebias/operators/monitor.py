"""Monitoring a saved model's error on delivered ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinebias.functions.text import utc_day


def daily_error(scored: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Per UTC day of ``time_col`` and overall (day NULL): n_lines, n_scored and rmse.

    Unscored rows (a user or movie the model lacks) are counted in n_lines
    but never enter the rmse, which is NULL when nothing was scored.
    """
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    return (scored.withColumn("day", utc_day(F.unix_seconds(time_col))).rollup("day")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count("prediction").alias("n_scored"),
                 F.sqrt(F.avg(err)).alias("rmse")))


def error_sums(scored: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Per UTC day: line count, scored count and sum of squared errors, for running totals."""
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    return (scored.withColumn("day", utc_day(F.unix_seconds(time_col))).groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count("prediction").alias("n_scored"),
                 F.sum(err).alias("sse")))


def error_from_sums(sums: DataFrame) -> DataFrame:
    """Turn per-day sums into the per-day and overall error table of ``daily_error``."""
    return (sums.rollup("day")
            .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.sum("n_scored").cast("bigint").alias("n_scored"),
                 F.sum("sse").alias("_sse"))
            .select("day", "n_lines", "n_scored",
                    F.when(F.col("n_scored") > 0, F.sqrt(F.col("_sse") / F.col("n_scored"))).alias("rmse")))
