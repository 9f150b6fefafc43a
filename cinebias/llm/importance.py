"""Keep documents by importance: how much likelier their text is as wanted text than as raw text.

Two generative models are counted over hashed word n-grams: one of a bounded
number of labelled, wanted documents and one of the whole corpus. A document's
weight is the sum of the log ratios of its n-grams, less what a wanted text with
as many n-grams gets on average, so that length alone decides nothing. Gumbel
noise on the weights turns the largest ``k`` into a sample without replacement;
``k`` is the number of documents that weigh as much as nearly all wanted ones do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cinebias.llm.scratch import written
from cinebias.llm.tokens import WORDS_AND_MARKS, mix, token_pieces

BUCKET_BITS = 20


def ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket and the row of every word, punctuation run and pair of neighbours, a bounded piece at a time.

    Pairs have half the buckets.
    """
    shift, half = np.uint64(65 - BUCKET_BITS), 1 << (BUCKET_BITS - 1)
    last, row = np.empty(0, np.uint64), np.empty(0, np.int64)  # the token before a piece
    for tokens, rows in token_pieces(texts, WORDS_AND_MARKS):
        before, places = np.concatenate([last, tokens]), np.concatenate([row, rows])
        pairs = mix(before[:-1] * np.uint64(31) + before[1:])[places[1:] == places[:-1]]
        yield (np.concatenate([(tokens >> shift).astype(np.int64), (pairs >> shift).astype(np.int64) + half]),
               np.concatenate([rows, places[1:][places[1:] == places[:-1]]]))
        last, row = before[-1:], places[-1:]


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of this task's n-grams in wanted and in all documents."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        wanted = np.asarray(batch.column(0).to_pylist(), bool)
        for buckets, rows in ngram_buckets(batch.column(1)):
            counts[1] += np.bincount(buckets, minlength=counts.shape[1])
            counts[0] += np.bincount(buckets[wanted[rows]], minlength=counts.shape[1])
    found = np.flatnonzero(counts[1])
    yield pa.record_batch([pa.array(found), pa.array(counts[0][found]), pa.array(counts[1][found])], ["bucket", "wanted", "raw"])


@dataclass
class ImportanceModel:
    """Log ratios by bucket, and their mean over wanted text that wasn't counted."""

    ratios: np.ndarray
    usual: float

    def weight(self, text: Column, damping: float = 0.7, temperature: float = 0.02) -> Column:
        """The log importance weight of whole texts; null and empty texts weigh 0.

        The sum over n n-grams is divided by n**damping, as sums over long texts
        stray further, and by ``temperature``: the lower, the less the noise of
        the sampling decides.
        """
        ratios, usual = self.ratios, self.usual

        @F.pandas_udf(DoubleType())
        def of(texts: pd.Series) -> pd.Series:
            total, n = np.zeros(len(texts)), np.zeros(len(texts))
            for buckets, rows in ngram_buckets(pa.array(texts, pa.string(), from_pandas=True)):
                if len(rows):
                    first = rows.min()
                    sums = np.bincount(rows - first, ratios[buckets] - usual)
                    total[first:first + len(sums)] += sums
                    n[first:first + len(sums)] += np.bincount(rows - first)
            return pd.Series(total / np.maximum(n, 1) ** damping / temperature)

        return of(text)


def examples(wanted: DataFrame, most: int) -> DataFrame:
    """At most ``most`` wanted documents, chosen by a hash of the id; every other one is only compared with, not counted."""
    chosen = wanted.select(F.col("doc_id").alias("example")).where("example is not null").distinct().orderBy(F.xxhash64("example"), "example").limit(most)
    return chosen.withColumn("counted", F.pmod(F.xxhash64("example", F.lit("half")), F.lit(2)) == 0)


def fit(docs: DataFrame, chosen: DataFrame, doubt: float = 10.0) -> ImportanceModel:
    """Count wanted text in the counted :func:`examples` and raw text in every document.

    ``doubt`` is added to each expected count, so that n-grams too rare to judge
    weigh next to nothing.
    """
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("example"), "left")
    counts = (marked.select(F.coalesce("counted", F.lit(False)).alias("counted"), "text")
              .mapInArrow(_tally, "bucket LONG, wanted LONG, raw LONG")
              .groupBy("bucket").agg(F.sum("wanted").alias("wanted"), F.sum("raw").alias("raw")))
    bucket, good, raw = (column.to_numpy() for column in counts.toArrow().columns)  # at most 2**BUCKET_BITS rows
    ratios = np.zeros(1 << BUCKET_BITS, np.float32)
    if good.sum():
        ratios[bucket] = np.log((good + doubt) / (raw * (good.sum() / raw.sum()) + doubt))
    others = marked.where("not counted").select(ImportanceModel(ratios, 0.0).weight(F.col("text"), 0, 1).alias("sum"),
                                                ImportanceModel(np.ones_like(ratios), 0.0).weight(F.col("text"), 0, 1).alias("n"))
    total, n = others.agg(F.sum("sum"), F.sum("n")).first()
    return ImportanceModel(ratios, total / n if n else 0.0)


def _kth_largest(values: DataFrame, k: int, bins: int = 10_000) -> float:
    """The k-th largest ``key``, by counting ever narrower bins; only counts reach the driver."""
    low, high = values.agg(F.min("key"), F.max("key")).first()
    while True:
        width = (high - low) / bins
        if low + width <= low:
            return low
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(bins - 1))
        counts = dict(values.where(F.col("key").between(low, high)).groupBy(place.alias("bin")).agg(F.count("*")).collect())
        for at in sorted(counts, reverse=True):
            if counts[at] >= k:
                break
            k -= counts[at]
        if counts[at] == k:  # the whole bin is in
            return values.where(F.col("key").between(low, high) & (place == at)).agg(F.min("key")).first()[0]
        low, high = values.where(F.col("key").between(low, high) & (place == at)).agg(F.min("key"), F.max("key")).first()


def _noisy(weight: Column, seed: int) -> Column:
    """The weight plus Gumbel noise that only seed and doc_id decide."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return weight - F.log(-F.log(uniform))


def _select(docs: DataFrame, wanted: DataFrame, keep_wanted: float, max_examples: int, seed: int) -> tuple[ImportanceModel, DataFrame, float]:
    """The model, the weight and noisy key of every document, and the smallest key that is in the sample."""
    chosen = written(examples(wanted, max_examples), "examples")
    model = fit(docs, chosen)
    weighed = written(docs.select("doc_id", model.weight(F.col("text")).alias("weight")).withColumn("key", _noisy(F.col("weight"), seed)), "weights")
    others = weighed.join(F.broadcast(chosen.where("not counted")), F.col("doc_id") == F.col("example"))
    usual = others.agg(F.percentile("weight", 1 - keep_wanted)).first()[0]
    if usual is None:  # nothing to compare with: all documents stay
        return model, weighed, float("-inf")
    k = weighed.where(F.col("weight") >= usual).count()
    return model, weighed, _kth_largest(weighed, k)


def sample_by_importance(docs: DataFrame, wanted: DataFrame, keep_wanted: float = 0.99, max_examples: int = 40_000, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` in the importance sample, with all their columns.

    ``wanted`` lists the doc_id of documents known to be good. At most
    ``max_examples`` of them are used, half to describe wanted text and half to
    place the cut, which should leave the share ``keep_wanted`` of them. Null and empty texts weigh 0,
    as an ordinary text does, and stay. Equal keys at the cut all stay, repeated
    rows share their fate. Without wanted documents all rows stay.
    """
    model, _, cut = _select(docs, wanted, keep_wanted, max_examples, seed)
    return docs.where(_noisy(model.weight(F.col("text")), seed) >= cut)


def importance_report(docs: DataFrame, wanted: DataFrame, keep_wanted: float = 0.99, max_examples: int = 40_000, seed: int = 42) -> DataFrame:
    """doc_id, weight and whether :func:`sample_by_importance` keeps the document."""
    _, weighed, cut = _select(docs, wanted, keep_wanted, max_examples, seed)
    return weighed.select("doc_id", "weight", (F.col("key") >= cut).alias("kept"))


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled documents of good quality without toxic language."""
    return spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")


def document_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The importance weight of every document and whether it is kept."""
    return importance_report(spark.read.parquet(f"{sf_dir}/documents.parquet"), good_documents(spark, sf_dir))
