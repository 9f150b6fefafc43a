"""cinebias: rating prediction and recommendation with additive bias models on Spark.

The library loads user-movie ratings and a movie catalog, makes repeatable
stratified hold-out splits, fits additive models (a global mean plus movie,
user, release-year and genre effects, each optionally shrunk by a penalty),
tunes the penalties, compares models by RMSE, profiles the data and
recommends unseen movies, all as DataFrame jobs.
"""

__all__ = ["__version__"]

__version__ = "0.2.0"
