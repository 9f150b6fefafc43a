"""Shared inputs of the jobs: enriched ratings, the two splits and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinebias.operators.effects import FULL_PENALTIES, EffectsModel, fit, full_stages
from cinebias.operators.enrich import build_rated, catalog_attributes, usable
from cinebias.operators.splits import holdout_with_add_back, train_test_with_drop
from cinebias.store import Store


class Inputs:
    """Lazily built inputs of one job over one source folder."""

    def __init__(self, spark: SparkSession, base: str, job: str, workspace: str | None = None):
        self.spark = spark
        self.base = base
        self.store = Store.for_job(spark, base, job, workspace)
        self._splits: Store | None = None
        self._version: str | None = None

    # ---------------------------------------------------------------- data
    def ratings(self) -> DataFrame:
        return self.store.ratings()

    def movies(self) -> DataFrame:
        return self.store.movies()

    def rated(self) -> DataFrame:
        """Every rating with title, genres and year."""
        return build_rated(self.ratings(), self.movies())

    def with_titles(self, split: DataFrame) -> DataFrame:
        """Rows of a finished split with title, genres and year."""
        return split.join(catalog_attributes(self.movies()), "movie_id", "left")

    def usable_rated(self) -> DataFrame:
        return usable(self.rated())

    def usable_ratings(self) -> DataFrame:
        return usable(self.ratings())

    def scratch(self, name: str, frame: DataFrame) -> DataFrame:
        return self.store.scratch(name, frame)

    # -------------------------------------------------------------- splits
    def data_version(self) -> str:
        """Name of the ratings and catalog this job reads.

        It covers the delivered files' names, sizes and times and the batches
        and catalog versions committed on top; no rows are read for it.
        """
        if self._version is None:
            self._version = self.store.version()
        return self._version

    def split_store(self) -> Store:
        """Splits and models are shared by every job over the same ratings and catalog."""
        if self._splits is None:
            self._splits = Store.for_job(self.spark, self.base, f"shared/{self.data_version()}")
        return self._splits

    def _holdout(self) -> DataFrame:
        """Ratings of both sides of the holdout, written once as a table partitioned by split.

        Splits are stored without titles, genres and years: these would take most of the room.
        """
        store = self.split_store()
        if not store.has("holdout"):
            split = holdout_with_add_back(self.usable_ratings(), materialize=store.scratch)
            split.write.mode("overwrite").partitionBy("split").parquet(store.path("holdout"))
        return store.read("holdout")

    def _train_test(self) -> DataFrame:
        """Ratings of train, test and dropped rows of dev, written once, partitioned by split."""
        store = self.split_store()
        if not store.has("train_test"):
            split = train_test_with_drop(self.dev_ratings(), materialize=store.scratch)
            split.write.mode("overwrite").partitionBy("split").parquet(store.path("train_test"))
        return store.read("train_test")

    def dev_ratings(self) -> DataFrame:
        return self._holdout().where(F.col("split") == "dev").drop("split")

    def train_ratings(self) -> DataFrame:
        return self._train_test().where(F.col("split") == "train").drop("split")

    def test_ratings(self) -> DataFrame:
        return self._train_test().where(F.col("split") == "test").drop("split")

    def holdout(self) -> DataFrame:
        """dev and validation rows with title, genres and year."""
        return self.with_titles(self._holdout())

    def dev(self) -> DataFrame:
        return self.with_titles(self.dev_ratings())

    def validation(self) -> DataFrame:
        return self.holdout().where(F.col("split") == "validation").drop("split")

    def train_test(self) -> DataFrame:
        """train, test and dropped rows of dev with title, genres and year."""
        return self.with_titles(self._train_test())

    def train(self) -> DataFrame:
        return self.with_titles(self.train_ratings())

    def test(self) -> DataFrame:
        return self.with_titles(self.test_ratings())

    # -------------------------------------------------------------- models
    def fit(self, rows: DataFrame, stages, mu: float | None = None) -> EffectsModel:
        """Fit on enriched rows, or on plain ratings with the current catalog's attributes."""
        catalog = None if "year" in rows.columns else catalog_attributes(self.movies())
        return fit(rows, stages, mu=mu, materialize=self.scratch, catalog=catalog)

    def full_model_path(self, penalties) -> str:
        """Where the full model of the current ratings and catalog is saved."""
        tag = "-".join(str(p) for p in penalties)
        return f"{self.split_store().root}/models/full-{tag}"

    def full_model(self, penalties=None) -> EffectsModel:
        """The full model fitted on all usable enriched ratings, saved once per data version."""
        penalties = tuple(penalties or FULL_PENALTIES)
        path = self.full_model_path(penalties)
        if self.store.written(f"{path}/meta"):
            return EffectsModel.load(self.spark, path)
        model = self.fit(self.usable_ratings(), full_stages(penalties))
        model.save(path, extra={"penalties": list(penalties)})
        return EffectsModel.load(self.spark, path)
