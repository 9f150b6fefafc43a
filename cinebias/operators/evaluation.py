"""Scoring held-out rows and comparing models by RMSE."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinebias.operators.effects import PRESETS, EffectsModel, Materialize, _keep, fit, rmse


def model_rmse(model: EffectsModel, rows: DataFrame) -> DataFrame:
    """One row: mu, n (rows scored) and rmse, NULL if any prediction is missing."""
    scored = model.transform(rows.select("user_id", "movie_id", "rating", "year", "genres"))
    return scored.agg(F.lit(model.mu).alias("mu"), F.count(F.lit(1)).alias("n"),
                      rmse(F.col("rating"), F.col("prediction")).alias("rmse"))


def leaderboard(train: DataFrame, test: DataFrame, materialize: Materialize = _keep) -> DataFrame:
    """Test RMSE of the six nested models fitted on train: model_no, method, rmse.

    The models are prefixes of two fits: the unshrunk movie and user model
    gives models 2 and 3, and the full shrunken model gives 4, 5 and 6.  All
    six predictions are computed in one pass over the test rows.
    """
    plain = fit(train, PRESETS[3][1], materialize=materialize)
    full = fit(train, PRESETS[6][1], mu=plain.mu, materialize=materialize)
    rows = test.select("user_id", "movie_id", "rating", "year", "genres")
    rows = full.with_effects(plain.with_effects(rows, prefix="_a"), prefix="_b")
    predictions = {
        1: F.lit(plain.mu),
        2: plain.prediction(1, "_a"),
        3: plain.prediction(2, "_a"),
        4: full.prediction(2, "_b"),
        5: full.prediction(3, "_b"),
        6: full.prediction(4, "_b"),
    }
    scores = rows.agg(*[rmse(F.col("rating"), p).alias(f"m{i}") for i, p in predictions.items()])
    entries = [F.struct(F.lit(i).cast("int").alias("model_no"), F.lit(PRESETS[i][0]).alias("method"),
                        F.col(f"m{i}").alias("rmse")) for i in predictions]
    return scores.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
