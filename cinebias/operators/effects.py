"""Additive bias models fitted in one sequential pass.

A model is a global mean ``mu`` followed by stages.  Each stage has a key
(movie, user, release year or genre string) and a penalty ``p``.  Starting
from ``residual = rating - mu``, every stage computes per key

    effect(k) = sum(residual over rows of k) / (count of rows of k + p)

and subtracts it from the residual before the next stage.  There is no
iteration: later effects depend on earlier ones, never the other way round.
With ``p = 0`` a stage is a plain mean of the residual.

A prediction is ``mu`` plus the row's effect from every stage, unclipped, and
is NULL if any stage lacks an effect for the row's key.  A NULL year or NULL
genre string is a group of its own with its own effect.

Each stage is a grouped aggregate (partial sums and counts combine map-side,
so a popular movie or heavy user is collapsed before the shuffle) followed by
a many-to-one left join of the effect table into the residual.  Effect tables
are materialised as they are made, so the plan does not grow with the stages.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STAGE_COLUMNS = {"movie": "movie_id", "user": "user_id", "year": "year", "genres": "genres"}
# Keys that may be NULL; a NULL key is one group and joins by null-safe equality.
NULLABLE_KINDS = {"year", "genres"}

# The six nested models compared on the test split, with their labels.
PRESETS: dict[int, tuple[str, list[tuple[str, float]]]] = {
    1: ("Global Mean", []),
    2: ("Movie Mean Model", [("movie", 0.0)]),
    3: ("Movie Mean with User Effect Model", [("movie", 0.0), ("user", 0.0)]),
    4: ("Regularized Movie Mean and User Effects", [("movie", 4.9), ("user", 4.9)]),
    5: ("Regularized Movie Mean and User Effects, with Year Effect",
        [("movie", 4.9), ("user", 4.9), ("year", 0.0)]),
    6: ("Regularized Movie Mean and User Effects, with Year and Genre Effects",
        [("movie", 4.9), ("user", 4.9), ("year", 0.0), ("genres", 35.0)]),
}

# Penalties of the full model: movie, user, year, genres.
FULL_PENALTIES = (4.9, 4.9, 0.0, 35.0)

Materialize = Callable[[str, DataFrame], DataFrame]


def _keep(name: str, frame: DataFrame) -> DataFrame:
    return frame


@dataclass(frozen=True)
class Stage:
    kind: str
    penalty: float

    @property
    def column(self) -> str:
        return STAGE_COLUMNS[self.kind]


def make_stages(pairs: Sequence[tuple[str, float]]) -> list[Stage]:
    stages = []
    for kind, penalty in pairs:
        if kind not in STAGE_COLUMNS:
            raise ValueError(f"unknown stage kind {kind!r}")
        if penalty < 0:
            raise ValueError("penalties must be >= 0")
        stages.append(Stage(kind, float(penalty)))
    return stages


def full_stages(penalties: Sequence[float] = FULL_PENALTIES) -> list[Stage]:
    return make_stages(list(zip(["movie", "user", "year", "genres"], penalties)))


def join_effect(rows: DataFrame, table: DataFrame, kind: str, name: str) -> DataFrame:
    """Left-join an effect table (key, n, effect) into rows as column ``name``."""
    column = STAGE_COLUMNS[kind]
    effects = table.select(F.col(column).alias("_key"), F.col("effect").alias(name))
    if kind in NULLABLE_KINDS:
        cond = rows[column].eqNullSafe(effects["_key"])
    else:
        cond = rows[column] == effects["_key"]
    # There are far fewer movies, years and genres than ratings: such tables go to the ratings, never the other way.
    return rows.join(effects if kind == "user" else F.broadcast(effects), cond, "left").drop("_key")


def shrunken_effects(rows: DataFrame, column: str, residual: str, penalty: float | Column,
                     count: Column | None = None) -> DataFrame:
    """Per key: n and sum(residual) / (n + penalty); ``count`` gives n where rows are sums already."""
    n = F.count(F.lit(1)) if count is None else count
    pen = penalty if isinstance(penalty, Column) else F.lit(float(penalty))
    return rows.groupBy(column).agg(n.alias("n"), (F.sum(residual) / (n + pen)).alias("effect"))


@dataclass
class EffectsModel:
    """``mu`` and one effect table per stage, in stage order."""

    mu: float
    n: int | None
    stages: list[Stage]
    tables: list[DataFrame] = field(default_factory=list)
    count_rows: Callable[[], int] | None = None

    def rows_used(self) -> int:
        """Number of rows the model was fitted on (counted on first use if unknown)."""
        if self.n is None and self.count_rows is not None:
            self.n = int(self.count_rows())
        return self.n

    def effect_rows(self) -> DataFrame:
        """stage, kind, key (as text), n, effect; stage 0 is the global mean."""
        spark = SparkSession.getActiveSession()
        head = spark.createDataFrame([(0, "mu", None, self.rows_used(), self.mu)],
                                     "stage INT, kind STRING, key STRING, n BIGINT, effect DOUBLE")
        out = head
        for i, (stage, table) in enumerate(zip(self.stages, self.tables), start=1):
            out = out.unionByName(table.select(
                F.lit(i).cast("int").alias("stage"), F.lit(stage.kind).alias("kind"),
                F.col(stage.column).cast("string").alias("key"),
                F.col("n").cast("bigint").alias("n"), F.col("effect").cast("double").alias("effect")))
        return out

    def with_effects(self, rows: DataFrame, upto: int | None = None, prefix: str = "_e") -> DataFrame:
        """Rows plus one effect column per stage (``_e1``, ``_e2``, ...)."""
        upto = len(self.stages) if upto is None else upto
        for i, (stage, table) in enumerate(zip(self.stages[:upto], self.tables[:upto]), start=1):
            rows = join_effect(rows, table, stage.kind, f"{prefix}{i}")
        return rows

    def prediction(self, upto: int | None = None, prefix: str = "_e") -> Column:
        upto = len(self.stages) if upto is None else upto
        expr = F.lit(self.mu)
        for i in range(1, upto + 1):
            expr = expr + F.col(f"{prefix}{i}")
        return expr

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Rows with ``output`` = mu + their effects; NULL where an effect is missing."""
        cols = rows.columns
        scored = self.with_effects(rows)
        return scored.select(*cols, self.prediction().alias(output))

    def save(self, path: str, extra: dict | None = None) -> None:
        """Write mu, the penalties and one table per stage under ``path``."""
        spark = SparkSession.getActiveSession()
        meta = {"mu": self.mu, "n": self.rows_used(),
                "stages": [[s.kind, s.penalty] for s in self.stages], **(extra or {})}
        for i, (stage, table) in enumerate(zip(self.stages, self.tables), start=1):
            table.write.mode("overwrite").parquet(f"{path}/stage{i}_{stage.kind}")
        spark.createDataFrame([(json.dumps(meta),)], "meta STRING").coalesce(1) \
            .write.mode("overwrite").parquet(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EffectsModel":
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
        stages = make_stages([(k, p) for k, p in meta["stages"]])
        tables = [spark.read.parquet(f"{path}/stage{i}_{s.kind}") for i, s in enumerate(stages, 1)]
        return cls(meta["mu"], meta["n"], stages, tables)


def global_mean(rows: DataFrame) -> tuple[float | None, int]:
    """Mean rating and number of rows with a rating."""
    row = rows.where(F.col("rating").isNotNull()) \
        .agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")).first()
    return row["mu"], row["n"]


def _attribute_sums(resid: DataFrame, columns: list[str], catalog: DataFrame | None) -> DataFrame:
    """Residual sum ``_r`` and row count ``_n`` per combination of movie attributes."""
    keys = columns if catalog is None else ["movie_id"]
    sums = resid.groupBy(*keys).agg(F.sum("_r").alias("_r"), F.count(F.lit(1)).alias("_n"))
    if catalog is None:
        return sums
    return sums.join(catalog.select("movie_id", *columns), "movie_id", "left").drop("movie_id")


def fit(rows: DataFrame, stages: Sequence[Stage] | Sequence[tuple[str, float]],
        mu: float | None = None, materialize: Materialize = _keep,
        catalog: DataFrame | None = None) -> EffectsModel:
    """Fit mu and the stages on rows with a rating, in stage order.

    Year and genres depend on the movie alone, so once only such stages are
    left the residuals are reduced to sums and counts.  With ``catalog``
    (unique movie_id, year, genres), ``rows`` need neither attribute: the
    catalog then meets one row per movie instead of every rating.
    """
    stages = [s if isinstance(s, Stage) else make_stages([s])[0] for s in stages]
    rows = rows.where(F.col("rating").isNotNull())
    n = None
    if mu is None:
        mu, n = global_mean(rows)
    if mu is None:
        raise ValueError("no rows with a rating to fit")
    columns = [s.column for s in stages]
    reduced = len(stages)  # from this stage on, sums replace rows
    while reduced and stages[reduced - 1].kind in NULLABLE_KINDS:
        reduced -= 1
    attributes = list(dict.fromkeys(columns[reduced:]))
    carried = ["movie_id"] if attributes and catalog is not None else attributes
    resid = rows.select(*dict.fromkeys(columns[:reduced] + carried), (F.col("rating") - F.lit(mu)).alias("_r"))
    tables = []
    for i, stage in enumerate(stages):
        if i == reduced:
            resid = materialize("attribute_sums", _attribute_sums(resid, attributes, catalog))
        count = F.count(F.lit(1)) if i < reduced else F.sum("_n")
        table = materialize(f"effects_{i + 1}_{stage.kind}",
                            shrunken_effects(resid, stage.column, "_r", stage.penalty, count))
        tables.append(table)
        if i + 1 == len(stages):
            break
        resid = join_effect(resid, table, stage.kind, "_e")
        if i < reduced:
            resid = resid.select(*dict.fromkeys(columns[i + 1:reduced] + carried),
                                 (F.col("_r") - F.col("_e")).alias("_r"))
        else:
            resid = resid.select(*dict.fromkeys(columns[i + 1:]), "_n",
                                 (F.col("_r") - F.col("_n") * F.col("_e")).alias("_r"))
        if stage.kind == "user" and i + 1 < reduced:
            # The user join is the one shuffle join of the fit; keep its output
            # so later stages read a narrow table instead of repeating it.
            resid = materialize(f"residual_{i + 1}", resid)
    model = EffectsModel(float(mu), n, list(stages), tables)
    if n is None:
        model.count_rows = lambda: rows.count()
    return model


def rmse(actual: Column, predicted: Column) -> Column:
    """sqrt(mean((actual - predicted)^2)); NULL when any prediction is NULL."""
    err = F.pow(actual - predicted, 2)
    return F.when(F.count(predicted) == F.count(F.lit(1)), F.sqrt(F.avg(err)))
