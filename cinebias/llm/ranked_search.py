"""Ranked search for many queries over all documents, with bit-sliced Bloom signatures.

The index holds one bitmap per signature bit for every block of documents: the
bitmaps of a term's bits, combined, show which documents may hold the term. Further
bits tell how often, in steps of powers of two. Signatures never miss a term, so the
summed weights of the terms found are an upper bound of a document's score.

A search first scores the documents with the highest bounds. Their scores are a
floor for the result, and every document whose bound reaches it is scored exactly
on its text. Queries are sent to the tasks in blocks of bounded size.

A document's score sums, over the query's terms, the term's weight times a share that
grows with its count in the document and shrinks with the document's length. All of
it is integer arithmetic, so results don't depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinebias.llm.scratch import written
from cinebias.llm.tokens import mix, token_pieces

# A term is a longest run of ASCII letters, digits and all other characters beyond ASCII.
TERMS = np.zeros(256, np.uint8)
for _run in ("09", "AZ", "az"):
    TERMS[ord(_run[0]):ord(_run[1]) + 1] = 1
TERMS[0x80:] = 1

_BITS = 3  # of a term in a signature
_ROOM = 16  # signature bits for each entry, at least
_STEPS = 1 << np.arange(62)
_BLOCK_DOCS = 512
_BLOCK_ENTRIES = 1 << 20
_QUERY_TERMS = 20_000  # in one block of queries


@dataclass
class Queries:
    """A block of queries: ``terms`` are sorted hashes, ``uses`` places in them, query after query."""

    ids: list
    starts: np.ndarray
    uses: np.ndarray
    terms: np.ndarray
    weights: np.ndarray | None = None
    docs: int = 0
    total: int = 0
    floors: np.ndarray | None = None

    def scores(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The score of every query (rows) for documents with these term counts (terms x documents)."""
        lengths = 75 + 25 * lengths * self.docs // self.total
        term, doc = np.nonzero(counts)
        n = counts[term, doc].astype(np.int64)
        parts = np.zeros(counts.shape, np.int64)
        parts[term, doc] = self.weights[term] * (1_000_000_000 * n // (1000 * n + 12 * lengths[doc]))
        return np.add.reduceat(parts[self.uses], self.starts, axis=0)


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries (item_id, text) that have terms, in blocks of at most about ``_QUERY_TERMS`` terms."""
    ids, found, size = [], [], 0

    def block() -> Queries:
        terms, uses = np.unique(np.concatenate(found), return_inverse=True)
        return Queries(list(ids), np.cumsum([0, *map(len, found[:-1])]), uses, terms)

    for row in queries.select("item_id", "text").toLocalIterator():
        terms = [h for h, _ in token_pieces(pa.array([row["text"]], pa.string()), TERMS)]
        if not sum(map(len, terms)):
            continue
        ids.append(row["item_id"])
        found.append(np.concatenate(terms))
        size += len(found[-1])
        if size >= _QUERY_TERMS:
            yield block()
            ids, found, size = [], [], 0
    if ids:
        yield block()


def _places(terms: np.ndarray, level, width: int) -> list[np.ndarray]:
    """The signature bits of terms that occur at least as often as the level says."""
    start = terms + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [(mix(start + np.uint64(i)) & np.uint64(width - 1)).astype(np.int64) for i in range(_BITS)]


def _merged(parts: list[tuple]) -> tuple[np.ndarray, ...]:
    """``parts`` as one, with every document and every term of a document once."""
    docs, lengths, terms, rows, counts = map(np.concatenate, zip(*parts))
    if len(parts) > 1 and all(a[0][-1] < b[0][0] for a, b in zip(parts, parts[1:])):
        return docs, lengths, terms, rows, counts
    docs, at = np.unique(docs, return_inverse=True)
    names, place = np.unique(terms, return_inverse=True)
    pairs, same = np.unique(rows * len(names) + place, return_inverse=True)
    rows, place = np.divmod(pairs, max(1, len(names)))
    return docs, np.bincount(at, lengths).astype(np.int64), names[place], rows, np.bincount(same, counts, len(pairs)).astype(np.int64)


def _counted(texts: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of whole documents that have terms: their rows and lengths, and (term, row, count) for each of their terms.

    With ``known`` (sorted), only these terms are counted, and given by their place in it.
    """
    held, size = [], 0
    for terms, rows in token_pieces(texts, TERMS):
        if not len(rows):
            continue
        if size >= _BLOCK_ENTRIES and rows[0] != held[-1][0][-1]:
            yield _merged(held)
            held, size = [], 0
        docs, lengths = np.unique(rows, return_counts=True)
        if known is not None:
            place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            found = known[place] == terms
            terms, rows = place[found], rows[found]
        held.append(_merged([(docs, lengths, terms, rows, np.ones(len(rows), np.int64))]))
        if size >= 4 * _BLOCK_ENTRIES:  # a very long text
            held = [_merged(held)]
        size = sum(len(h[2]) for h in held) + sum(len(h[0]) for h in held)
    if held:
        yield _merged(held)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block of signatures for documents with about equally many terms."""
    for batch in batches:
        for docs, lengths, terms, rows, counts in _counted(batch.column(1)):
            levels, at = np.searchsorted(_STEPS, counts) + 1, np.searchsorted(docs, rows)
            sizes = np.bincount(at, levels).astype(np.int64)
            order = np.argsort(sizes, kind="stable")
            classes = np.searchsorted(_STEPS, sizes[order])
            cuts = [0, *(np.flatnonzero(np.diff(classes)) + 1), len(order)]
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            at = place[at]
            for low, high in zip(cuts, cuts[1:]):
                for start in range(low, high, _BLOCK_DOCS):
                    stop = min(high, start + _BLOCK_DOCS)
                    own = (at >= start) & (at < stop)
                    width = _ROOM << int(classes[start])
                    bits = np.zeros((width, stop - start), bool)
                    times = levels[own]
                    level = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    doc = np.repeat(at[own] - start, times)
                    for bit in _places(np.repeat(terms[own], times), level, width):
                        bits[bit, doc] = True
                    chosen = order[start:stop]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0).take(pa.array(docs[chosen])).to_pylist()], pa.list_(pa.int64())), pa.array([lengths[chosen]], pa.list_(pa.int64())),
                         pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())], ["doc_ids", "lengths", "slices"])


def signatures(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text): doc_ids, their lengths in terms, and the bitmaps of a block."""
    return docs.select("doc_id", "text").mapInArrow(_signatures, "doc_ids array<long>, lengths array<long>, slices binary")


def _may_hold(queries: Queries, slices: bytes, docs: int) -> np.ndarray:
    """For each term and document of a block the highest count that the signatures allow."""
    bitmaps = np.frombuffer(slices, np.uint8).reshape(-1, (docs + 7) // 8)
    levels = np.zeros((len(queries.terms), docs), np.uint8)
    open_, before = np.arange(len(queries.terms)), np.uint8(255)
    for level in range(len(_STEPS)):
        a, b, c = (bitmaps[p] for p in _places(queries.terms[open_], level, len(bitmaps)))
        found = a & b & c & before
        some = found.any(axis=1)
        open_, before = open_[some], found[some]
        if not len(open_):
            break
        levels[open_] += np.unpackbits(before, axis=1, count=docs)
    return np.where(levels, _STEPS[np.maximum(levels, 1) - 1], 0)


def _bounds(queries: Queries, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(doc_ids, upper bounds of every query's score) for each block of the index."""
    for batch in batches:
        for ids, lengths, slices in zip(*batch.columns):
            lengths = lengths.values.to_numpy()
            yield ids.values.to_numpy(), queries.scores(_may_hold(queries, slices.as_buffer(), len(lengths)), lengths)


def _rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], ["query", "doc_id", "score"])


def _highest_bounds(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The documents of the k highest bounds of each query."""
    def found(batches):
        ids, best = np.zeros((len(queries.ids), 0), np.int64), np.zeros((len(queries.ids), 0), np.int64)
        for own, bounds in _bounds(queries, batches):
            ids, best = np.hstack([ids, np.broadcast_to(own, bounds.shape)]), np.hstack([best, bounds])
            top = np.argpartition(-best, min(k, best.shape[1]) - 1, axis=1)[:, :k]
            ids, best = np.take_along_axis(ids, top, 1), np.take_along_axis(best, top, 1)
        query, at = np.nonzero(best)
        yield _rows(query, ids[query, at], best[query, at])

    return _top(index.mapInArrow(found, "query int, doc_id long, score long"), k)


def _not_excluded(index: DataFrame, queries: Queries) -> DataFrame:
    """Documents whose bound reaches the floor of some query."""
    def found(batches):
        for ids, bounds in _bounds(queries, batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids[(bounds >= queries.floors[:, None]).any(axis=0)])], ["doc_id"])

    return index.mapInArrow(found, "doc_id long")


def _holders(docs: DataFrame, queries: Queries) -> np.ndarray:
    """In how many documents each term of the queries occurs."""
    def count(batches):
        total = np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for _, _, terms, _, _ in _counted(batch.column(0), queries.terms):
                total += np.bincount(terms, minlength=len(total))
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int32()), pa.array(total[term])], ["term", "n"])

    found = np.zeros(len(queries.terms), np.int64)
    for term, n in docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    return found


def _scored(docs: DataFrame, queries: Queries) -> DataFrame:
    """The exact scores of ``docs`` that reach the floors."""
    def score(batches):
        for batch in batches:
            for docs, lengths, terms, rows, counts in _counted(batch.column(1), queries.terms):
                at = np.searchsorted(docs, rows)
                for start in range(0, len(docs), _BLOCK_DOCS):
                    own = slice(*np.searchsorted(rows, [docs[start], docs[min(start + _BLOCK_DOCS, len(docs)) - 1] + 1]))
                    table = np.zeros((len(queries.terms), len(docs[start:start + _BLOCK_DOCS])), np.int64)
                    table[terms[own], at[own] - start] = counts[own]
                    scores = queries.scores(table, lengths[start:start + _BLOCK_DOCS])
                    query, doc = np.nonzero(scores >= queries.floors[:, None])
                    yield _rows(query, batch.column(0).take(pa.array(docs[start + doc])), scores[query, doc])

    return docs.select("doc_id", "text").mapInArrow(score, "query int, doc_id long, score long")


def _top(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for each row of ``items`` (item_id, text).

    Only scores above 0 count; equal scores rank by doc_id. Null and empty texts have
    no terms: such items get no rows, and such documents are never found. Documents
    without a doc_id take no part. Repeated documents are each ranked, and repeated
    items each get their rows. Further columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    index = written(signatures(docs), "signatures")
    size = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    results = []
    for queries in query_blocks(items) if size[0] else ():
        queries.docs, queries.total = map(int, size)
        held = _holders(docs, queries)
        queries.weights = np.array([math.floor(1000 * math.log((2 * queries.docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        queries.floors = np.ones(len(queries.ids), np.int64)
        first = written(_highest_bounds(index, queries, k).select("doc_id").distinct(), "highest-bounds")
        tried = _top(_scored(docs.join(first, "doc_id", "left_semi"), queries), k)
        for row in tried.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") == k).collect():
            queries.floors[row["query"]] = row["floor"]
        rest = written(_not_excluded(index, queries).distinct(), "not-excluded")
        best = _top(_scored(docs.join(rest, "doc_id", "left_semi"), queries), k)
        names = spark.createDataFrame(list(enumerate(queries.ids)), "query INT, item_id LONG")
        results.append(written(best.join(names, "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"), "ranked"))
    if not results:
        return spark.createDataFrame([], "item_id LONG, rank INT, doc_id LONG, score LONG")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def benchmark_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
