"""Repeatable stratified hold-out splits.

A split draws exactly ``ceil(p * n)`` rows from every rating stratum of ``n``
rows.  Strata come from the exact 0/25/50/75/100% quantiles of the rating
(linear interpolation between order statistics); equal cut points merge and
every stratum is closed on the right, the first also on the left.

Which rows are drawn is decided by an MD5 digest of the seed and the row's
key columns, so the sample does not depend on row order or partitioning.
Within a stratum the rows with the smallest digests are taken.  Ranking a
whole stratum would put it in one task, so instead:

1. every row's digest is worked out once and its prefix stored with the row;
   rows are counted per (stratum, prefix), at most ``strata * 16**digits`` counts;
2. a running count over the prefixes finds each stratum's boundary: buckets
   below it are taken whole, those above it are left out;
3. only the one boundary bucket per stratum is ranked, on distinct rows, so
   a group of identical copies is a single row with a copy count; its copies
   are expanded again in chunks spread over many tasks.

``holdout`` then checks that every held-out row's movie and user also occur
among the rows that stay, and either returns uncovered rows to the staying
side (the outer development/validation split) or drops them (the inner
train/test split).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]
RATING_KEYS = ["user_id", "movie_id", "rating", "ts"]
DIGEST_DIGITS = 3
EXPAND_CHUNK = 1 << 20

Materialize = Callable[[str, DataFrame], DataFrame]


def _keep(name: str, frame: DataFrame) -> DataFrame:
    return frame


def cut_points(rows: DataFrame, label: str = "rating") -> list[float]:
    """Distinct exact quantile cut points of ``label`` over non-null rows, ascending.

    ``percentile`` keeps a map from value to count in its buffer and combines
    it map-side, so its state is bounded by the number of distinct labels,
    ten on a half-star scale.  Labels are counted first, which is faster.
    """
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    values = counts.agg(F.percentile(label, probs, F.col("_n"))).first()[0]
    return sorted(set(values)) if values else []


def strata_bounds(cuts: Sequence[float]) -> list[tuple[int, float, float]]:
    """(stratum, lower, upper) for consecutive distinct cut points."""
    if len(cuts) == 1:
        return [(1, cuts[0], cuts[0])]
    return [(i + 1, cuts[i], cuts[i + 1]) for i in range(len(cuts) - 1)]


def stratum_of(label: Column, cuts: Sequence[float]) -> Column:
    """Stratum number, from 1: one plus the interior cut points below the label."""
    expr = F.lit(1)
    for cut in cuts[1:-1]:
        expr = expr + (label > F.lit(cut)).cast("int")
    return expr.cast("int")


def rating_strata(rows: DataFrame, label: str = "rating") -> DataFrame:
    """One row per stratum: stratum, lower, upper and n, the usable rows in it."""
    spark = rows.sparkSession
    cuts = cut_points(rows, label)
    bounds = spark.createDataFrame(strata_bounds(cuts), "stratum INT, lower DOUBLE, upper DOUBLE")
    counts = (rows.where(F.col(label).isNotNull())
              .groupBy(stratum_of(F.col(label), cuts).alias("stratum"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (bounds.join(F.broadcast(counts), "stratum", "left")
            .select("stratum", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def row_digest(seed: int, keys: Sequence[str]) -> Column:
    """MD5 hex digest of 'seed:key1:key2:...'; NULL keys are skipped."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))


def stratified_sample(rows: DataFrame, fraction: float, seed: int,
                      keys: Sequence[str] = RATING_KEYS, label: str = "rating",
                      materialize: Materialize = _keep,
                      digits: int = DIGEST_DIGITS, group: Sequence[str] = ()) -> DataFrame:
    """Every row of ``rows`` with a non-null label, plus ``stratum`` and ``sampled``.

    Exactly ``ceil(fraction * n)`` rows of a stratum of ``n`` are sampled,
    computed in exact decimal arithmetic.  Repeated rows keep their count.
    With ``group`` columns, every group (for example one archive) gets its
    own strata and quotas.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    group = list(group)
    columns = rows.columns
    rows = rows.where(F.col(label).isNotNull())
    if group:
        probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
        cuts = rows.groupBy(*group).agg(F.array_sort(F.array_distinct(F.percentile(label, probs))).alias("_cuts"))
        cuts = materialize("sample_cuts", cuts)
        interior = F.slice("_cuts", 2, F.greatest(F.size("_cuts") - 2, F.lit(0)))
        stratum = (F.size(F.filter(interior, lambda c: c < F.col(label))) + 1).cast("int")
        keyed = rows.join(cuts, group).withColumn("stratum", stratum).drop("_cuts")
    else:
        keyed = rows.withColumn("stratum", stratum_of(F.col(label), cut_points(rows, label)))
    digest = row_digest(seed, [*group, *keys])
    # A digest takes longer than reading a stored row: each is worked out once, and its prefix kept with the row.
    keyed = materialize("sample_rows", keyed.withColumn("_b", F.substring(digest, 1, digits)))
    part_cols = [*group, "stratum"]

    by_prefix = Window.partitionBy(*part_cols).orderBy("_b")
    upto = F.sum("_n").over(by_prefix.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    quota = F.ceil(F.lit(Decimal(str(fraction))) * F.sum("_n").over(Window.partitionBy(*part_cols)))
    boundary = F.struct("_b", (F.col("_quota") - F.col("_upto") + F.col("_n")).alias("_need"))
    edges = (keyed.groupBy(*part_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
             .withColumns({"_upto": upto, "_quota": quota.cast("bigint")})
             .groupBy(*part_cols).agg(F.min(F.when(F.col("_upto") > F.col("_quota"), boundary)).alias("_edge"))
             .select(*part_cols, F.col("_edge._b").alias("_edge"), F.col("_edge._need").alias("_need")))
    edges = materialize("sample_edges", edges)
    if not group:
        edges = F.broadcast(edges)  # one row per stratum
    flagged = keyed.join(edges, part_cols)

    out_cols = [*columns, "stratum", "sampled"]
    # Without a boundary bucket the whole stratum is sampled.
    whole = (flagged.where(F.col("_edge").isNull() | (F.col("_b") != F.col("_edge")))
             .withColumn("sampled", F.coalesce(F.col("_b") < F.col("_edge"), F.lit(True))).select(*out_cols))

    order = ["_h", *keys, *[c for c in columns if c not in keys]]
    by_digest = Window.partitionBy(*part_cols, "_b").orderBy(*order)
    distinct = (flagged.where(F.col("_b") == F.col("_edge")).withColumn("_h", digest)
                .groupBy(*dict.fromkeys([*columns, *part_cols, "_b", "_h", "_need"]))
                .agg(F.count(F.lit(1)).alias("_m")))
    taken = F.coalesce(F.sum("_m").over(by_digest.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))
    distinct = distinct.withColumn("_t", F.least(F.greatest(F.col("_need") - taken, F.lit(0)),
                                                 F.col("_m")))
    boundary = expand_copies(distinct, "_m", "_t").select(*out_cols)
    return whole.unionByName(boundary)


def expand_copies(distinct: DataFrame, copies: str, first_k: str) -> DataFrame:
    """One row per copy of each distinct row; the first ``first_k`` copies are sampled.

    Copies are produced in chunks of ``EXPAND_CHUNK`` that are spread across
    tasks first, so a row with a huge copy count is not expanded by one task.
    """
    chunks = distinct.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(copies) - 1) / EXPAND_CHUNK))))
    chunks = chunks.repartition("_chunk", "_h")
    size = F.least(F.lit(EXPAND_CHUNK), F.col(copies) - F.col("_chunk") * EXPAND_CHUNK)
    return (chunks.withColumn("_j", F.explode(F.sequence(F.lit(0), size - 1)))
            .withColumn("sampled", F.col("_chunk") * EXPAND_CHUNK + F.col("_j") < F.col(first_k)))


def approx_sample(rows: DataFrame, fraction: float, seed: int, label: str = "rating") -> DataFrame:
    """Rows with a non-null label, each sampled independently with probability ``fraction``.

    The count per stratum is only close to ``fraction * n``. Equal rows are
    counted first and told apart by a copy number, and a hash of seed, row and
    copy number decides. So the sample depends neither on how the rows are
    partitioned nor on how often the result is computed.
    """
    rows = rows.where(F.col(label).isNotNull())
    distinct = (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_m"))
                .withColumns({"_h": row_digest(seed, rows.columns), "_none": F.lit(0)}))
    drawn = F.pmod(F.xxhash64("_h", "_chunk", "_j"), F.lit(1 << 52)) < F.lit(int(fraction * (1 << 52)))
    return expand_copies(distinct, "_m", "_none").withColumn("sampled", drawn).select(*rows.columns, "sampled")


def coverage_split(flagged: DataFrame, keep_label: str, held_label: str,
                   uncovered_label: str,
                   covered_by: Sequence[Sequence[str]] = (("movie_id",), ("user_id",))
                   ) -> DataFrame:
    """Label rows by ``sampled`` and by whether their keys occur among unsampled rows.

    Coverage is tested once, against the unsampled rows only.  Each key set
    is a distinct aggregate; the held-out rows are left-joined to it, so no
    row is multiplied and no anti join on whole rows is needed.
    """
    kept = flagged.where(~F.col("sampled"))
    held = flagged.where(F.col("sampled"))
    for i, key in enumerate(covered_by):
        present = kept.select(*key).distinct().withColumn(f"_c{i}", F.lit(True))
        held = held.join(present, list(key), "left")
    covered = F.lit(True)
    for i, _ in enumerate(covered_by):
        covered = covered & F.coalesce(F.col(f"_c{i}"), F.lit(False))
    held = held.withColumn("split", F.when(covered, F.lit(held_label)).otherwise(uncovered_label))
    kept = kept.withColumn("split", F.lit(keep_label))
    cols = [c for c in flagged.columns if c not in ("sampled", "stratum")] + ["split"]
    return kept.select(*cols).unionByName(held.select(*cols))


def holdout_with_add_back(rated: DataFrame, fraction: float = 0.1, seed: int = 1,
                          keys: Sequence[str] = RATING_KEYS,
                          materialize: Materialize = _keep) -> DataFrame:
    """Split usable rows into 'dev' and 'validation'; uncovered held-out rows return to dev."""
    flagged = stratified_sample(rated, fraction, seed, keys, materialize=materialize)
    return coverage_split(flagged, "dev", "validation", "dev")


def train_test_with_drop(dev: DataFrame, fraction: float = 0.2, seed: int = 1974,
                         keys: Sequence[str] = RATING_KEYS,
                         materialize: Materialize = _keep) -> DataFrame:
    """Split dev into 'train' and 'test'; uncovered held-out rows become 'dropped'."""
    flagged = stratified_sample(dev, fraction, seed, keys, materialize=materialize)
    return coverage_split(flagged, "train", "test", "dropped")


def approx_holdout(rated: DataFrame, fraction: float = 0.1, seed: int = 1,
                   materialize: Materialize = _keep) -> DataFrame:
    """Like ``holdout_with_add_back`` with independent per-row sampling."""
    flagged = materialize("flagged", approx_sample(rated, fraction, seed))
    return coverage_split(flagged, "dev", "validation", "dev")
