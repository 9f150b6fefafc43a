"""The rating study end to end, as one report.

Loads and enriches the ratings, splits off validation and test rows, fits
and compares the six nested models, profiles effects, years and genres,
recommends five movies for a sample user and validates the full model on
the untouched validation rows.  Every part is also written as its own table;
the returned report has one row per figure: section, item, value and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinebias.operators import effects as fx
from cinebias.operators import evaluation, explore, recommend
from cinebias.plans.common import Inputs

REPORT_SCHEMA = "section STRING, item STRING, value DOUBLE, text STRING"


def _rows(frame: DataFrame, section: str, item, value, text=None) -> DataFrame:
    return frame.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                        value.cast("double").alias("value"),
                        (text if text is not None else F.lit(None)).cast("string").alias("text"))


def rating_study_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole study as one report table; each part is also written as its own table."""
    job = Inputs(spark, base, "rating_study_report")
    store = job.store
    train, test, dev, validation = job.train_ratings(), job.test_ratings(), job.dev_ratings(), job.validation()
    sizes = spark.createDataFrame(
        [("rated rows", float(job.rated().count())), ("usable rows", float(job.usable_rated().count())),
         ("dev rows", float(dev.count())), ("validation rows", float(validation.count())),
         ("train rows", float(train.count())), ("test rows", float(test.count()))],
        "item STRING, value DOUBLE")
    board = store.write("leaderboard", evaluation.leaderboard(job.train(), job.test(), job.scratch))
    movie_effects = job.fit(train, [("movie", 0.0)]).tables[0]
    summary = store.write("item_effect_summary", explore.effect_summary(movie_effects))
    years = store.write("year_deviation", explore.year_deviation(job.dev(), fx.global_mean(train)[0]))
    genres = store.write("genre_profile", explore.genre_profile(job.dev()))
    model = job.fit(train, fx.PRESETS[4][1])
    user = recommend.sample_user(job.ratings())
    recs = store.write("sample_recommendations",
                       recommend.recommend_for_user(model, dev, job.movies(), user))
    full = job.fit(dev, fx.full_stages())
    valid = store.write("validation_result", evaluation.model_rmse(full, validation))
    parts = [
        _rows(sizes, "data", F.col("item"), F.col("value")),
        _rows(board, "leaderboard", F.col("model_no"), F.col("rmse"), F.col("method")),
        _rows(summary, "movie effects", F.lit("mean"), F.col("mean_effect")),
        _rows(summary, "movie effects", F.lit("sd"), F.col("sd_effect")),
        _rows(years, "year deviation", F.col("year"), F.col("deviation")),
        _rows(explore.top_ranked(genres, 5), "top genres", F.col("rank"), F.col("mean_rating"), F.col("genres")),
        _rows(explore.bottom_ranked(genres, 5), "bottom genres", F.col("rank"), F.col("mean_rating"),
              F.col("genres")),
        _rows(recs, "recommendations", F.col("rank"), F.col("prediction"),
              F.concat_ws(" ", F.col("user_id").cast("string"), F.col("title"))),
        _rows(valid, "validation", F.lit("full model rmse"), F.col("rmse")),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return store.write("report", report)
