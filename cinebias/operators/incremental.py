"""The full model kept current from sums, without refitting from all ratings.

A new rating moves the global mean, and with it every effect.  Both movie and
user effects are linear in the mean, though: effect = base - mean * share, where

    movie:  base = sum(rating) / (n + p)              share = n / (n + p)
    user:   base = sum(rating - movie base) / (n + p)  share = sum(1 - movie share) / (n + p)

Base and share change only for movies in the batch and for users who have rated
one of them.  So the sums over ratings that the later stages need are kept per user
and per movie, and a batch adds what its rows and the changed bases and shares
make of a difference.  Effects follow from the sums of one row per movie and user.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinebias.operators.effects import EffectsModel, full_stages, join_effect, shrunken_effects
from cinebias.operators.enrich import catalog_attributes, usable
from cinebias.store import Store

SUMS = ["n", "total", "bases", "shares"]
_KIND = "effect_sums"
_START = "delivered"


def _sums(key: str) -> str:
    return f"{key} BIGINT, n BIGINT, total DOUBLE, bases DOUBLE, shares DOUBLE"


def _added(sums: DataFrame, more: DataFrame, key: str) -> DataFrame:
    """``sums`` with the sums of ``more`` added per key, and the old ones as ``old_*``."""
    old = sums.select(key, *[F.col(c).alias(f"old_{c}") for c in SUMS])
    joined = old.join(more, key, "full")
    both = {c: F.coalesce(f"old_{c}", F.lit(0)) + F.coalesce(c, F.lit(0)) for c in SUMS}
    return joined.select(key, *[both[c].alias(c) for c in SUMS], *[F.coalesce(f"old_{c}", F.lit(0)).alias(f"old_{c}") for c in SUMS])


def _parts(penalty: float, prefix: str = "") -> tuple[Column, Column]:
    """base and share of a key's effect; 0 for a key without ratings."""
    n, total, bases, shares = (F.col(prefix + c) for c in SUMS)
    known = n > 0
    return (F.when(known, (total - bases) / (n + penalty)).otherwise(0.0),
            F.when(known, (n - shares) / (n + penalty)).otherwise(0.0))


def _changed(sums: DataFrame, key: str, penalty: float) -> DataFrame:
    """Per key of an ``_added`` table: base, share, and by how much they changed."""
    (base, share), (old_base, old_share) = _parts(penalty), _parts(penalty, "old_")
    return sums.select(key, base.alias("base"), share.alias("share"), (base - old_base).alias("base_step"),
                       (share - old_share).alias("share_step"))


def _spread(batch: DataFrame, history: DataFrame, changed: DataFrame, on: str, to: str) -> DataFrame:
    """What a batch and the changed effects of its keys ``on`` add to the sums of the keys ``to``."""
    moved = changed.where("base_step <> 0 or share_step <> 0")
    new = batch.join(changed, on).select(to, F.lit(1).alias("n"), F.col("rating").alias("total"), F.col("base").alias("bases"), F.col("share").alias("shares"))
    old = history.join(moved, on).select(to, F.lit(0).alias("n"), F.lit(0.0).alias("total"), F.col("base_step").alias("bases"), F.col("share_step").alias("shares"))
    return new.unionByName(old).groupBy(to).agg(*[F.sum(c).alias(c) for c in SUMS])


class EffectSums:
    """The saved sums of a store's ratings; a version for each fold."""

    def __init__(self, store: Store, penalties: Sequence[float]):
        self.store = store
        self.stages = full_stages(penalties)

    def _folder(self, batches: Sequence[str]) -> str:
        name = hashlib.sha1("\n".join(batches).encode()).hexdigest()[:16]
        return f"{self.store.root}/models/sums-{'-'.join(str(s.penalty) for s in self.stages)}/{name}"

    def _kind(self) -> str:
        return f"{_KIND}-{'-'.join(str(s.penalty) for s in self.stages)}"

    def _latest(self) -> str | None:
        """The folder of the latest sums."""
        tables = list(self.store.batches(self._kind()).values())
        return tables[-1].rsplit("/", 1)[0] if tables else None

    def catch_up(self) -> None:
        """Fold in the delivered ratings, then all committed batches that the sums lack, each once.

        Batches that wait together are folded in together: a fold visits the earlier ratings
        of all changed movies and users, however small the batch.
        """
        if not self.store.batches(self._kind()):
            self._fold([_START], usable(self.store.ratings(batches=())), None)
        done = self.store.batches(self._kind())
        waiting = {name: path for name, path in self.store.batches("ratings").items() if name not in done}
        if waiting:
            self._fold(list(waiting), usable(self.store.spark.read.parquet(*waiting.values())), usable(self.store.ratings(batches=done)))

    def _fold(self, batches: Sequence[str], batch: DataFrame, history: DataFrame | None) -> None:
        spark, folder, before = self.store.spark, self._folder(batches), self._latest()
        movie_penalty, user_penalty = self.stages[0].penalty, self.stages[1].penalty
        read = lambda key, name: spark.read.parquet(f"{before}/{name}").select(key, *SUMS) if before else spark.createDataFrame([], _sums(key))
        movies, users = read("movie_id", "movies"), read("user_id", "users")
        batch = batch.select("user_id", "movie_id", "rating")
        history = batch.limit(0) if history is None else history.select("user_id", "movie_id")

        # Movie effects come first: their bases and shares need no other sums.
        own = batch.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
        rated = movies.select("movie_id", "n", "total").join(own.select("movie_id"), "movie_id", "left_semi")
        zero = [F.lit(0.0).alias("bases"), F.lit(0.0).alias("shares")]
        changed = self.store.scratch("changed_movies", _changed(_added(rated.select("*", *zero), own.select("*", *zero), "movie_id"), "movie_id", movie_penalty))
        if not self.store.written(f"{folder}/users"):
            _added(users, _spread(batch, history, changed, "movie_id", "user_id"), "user_id").write.mode("overwrite").parquet(f"{folder}/users")
        changed = _changed(spark.read.parquet(f"{folder}/users"), "user_id", user_penalty)
        self.store.commit(self._kind(), f"{folder}/movies", batches,
                          _added(movies, _spread(batch, history, changed, "user_id", "movie_id"), "movie_id").select("movie_id", *SUMS))

    def model(self) -> EffectsModel:
        """The full model that the latest sums give with the current catalog."""
        folder = self._latest()
        movies, users = self.store.spark.read.parquet(f"{folder}/movies"), self.store.spark.read.parquet(f"{folder}/users")
        whole = movies.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
        if not whole["n"]:
            raise ValueError("no rows with a rating to fit")
        mu, (first, second, third, fourth) = whole["total"] / whole["n"], self.stages
        effect = (F.col("total") - mu * F.col("n")) / (F.col("n") + first.penalty)
        base, share = _parts(second.penalty)
        left = F.col("total") - mu * F.col("n") - F.col("n") * effect - (F.col("bases") - mu * F.col("shares"))
        rest = (movies.select("movie_id", F.col("n").alias("_n"), left.alias("_r"))
                .join(catalog_attributes(self.store.movies()).select("movie_id", "year", "genres"), "movie_id", "left"))
        years = self.store.scratch("years", shrunken_effects(rest, "year", "_r", third.penalty, F.sum("_n")))
        rest = join_effect(rest, years, "year", "_e").select("genres", "_n", (F.col("_r") - F.col("_n") * F.col("_e")).alias("_r"))
        tables = [movies.select("movie_id", "n", effect.alias("effect")), users.select("user_id", "n", (base - mu * share).alias("effect")),
                  years, shrunken_effects(rest, "genres", "_r", fourth.penalty, F.sum("_n"))]
        return EffectsModel(mu, whole["n"], self.stages, tables)
