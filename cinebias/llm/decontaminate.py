"""Find benchmark items in documents, also with small changes.

Texts are compared by their letters and digits alone, lower-cased. An item of n
characters that occurs with at most e edits shares at least n - q + 1 - q * e
of its q-grams with the document (the q-gram lemma), all near one diagonal. So
shared q-grams are counted in overlapping bands of diagonals, bands with too few
are dropped, and the rest are aligned within the band.

Documents are only mapped, never shuffled. Items are sent to all tasks in slices
of bounded size, one at a time; more items mean more passes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cinebias.llm.scratch import written

Q = 8
SLICE_CHARS = 4_000_000
_BLOCK_CHARS = 1 << 20
_TABLE_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter or digit, else 0."""
    return np.array([ord(c.lower()[0]) if c.isalnum() else 0 for c in map(chr, range(sys.maxunicode + 1))], np.uint32)


def fold(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits of a text, lower-cased, and where they stand in it."""
    letters = _folded()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    at = np.flatnonzero(letters)
    return letters[at], at


def _grams(letters: np.ndarray) -> np.ndarray:
    """Every run of Q letters as one integer, a byte each; equal runs have equal integers."""
    if len(letters) < Q:
        return np.empty(0, np.uint64)
    small = np.ascontiguousarray((letters ^ (letters >> 8)).astype(np.uint8))
    return np.ndarray((len(small) - Q + 1,), np.uint64, small, strides=(1,)).copy()


def band_edits(item: np.ndarray, text: np.ndarray, start: int, width: int) -> int:
    """The fewest edits that turn ``item`` into some part of ``text`` on the diagonals from ``start`` on."""
    padded = np.zeros(len(item) + width, text.dtype)
    low, high = max(0, start), min(len(text), start + len(padded))
    padded[low - start:high - start] = text[low:high]
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, letter in enumerate(item):
        new = row + (padded[i:i + width] != letter)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


class Items:
    """Benchmark items, indexed by q-gram."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.ids, self.letters, grams, owner, offset = [], [], [], [], []
        for item_id, text in items:
            letters = fold(text or "")[0]
            own = _grams(letters)
            if len(own):
                grams.append(own)
                owner.append(np.full(len(own), len(self.ids)))
                offset.append(np.arange(len(own)))
                self.ids.append(item_id)
                self.letters.append(letters)
        sizes = np.array([len(x) for x in self.letters], np.int64)
        self.edits = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - Q) // Q)
        self.needed = sizes - Q + 1 - Q * self.edits
        self.stride = 2 * self.edits + 1
        if grams:
            grams, owner, offset = map(np.concatenate, (grams, owner, offset))
            order = np.argsort(grams, kind="stable")
            self.owner, self.offset = owner[order], offset[order]
            self.grams, self.first = np.unique(grams[order], return_index=True)
            self.count = np.diff(np.append(self.first, len(grams)))
            self.maybe = np.zeros(1 << _TABLE_BITS, bool)
            self.maybe[self._cell(self.grams)] = True

    @staticmethod
    def _cell(grams: np.ndarray) -> np.ndarray:
        return (grams * _SPREAD) >> np.uint64(64 - _TABLE_BITS)

    def _bands(self, grams: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, band) of all bands with enough shared q-grams; a band is two strides wide and overlaps the next by one."""
        at = np.flatnonzero(self.maybe[self._cell(grams)])
        place = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[place] == grams[at]
        at, place = at[same], place[same]
        keys, totals = [], []
        for i in range(0, len(at), 1 << 16):
            times = self.count[place[i:i + (1 << 16)]]
            entry = np.repeat(self.first[place[i:i + (1 << 16)]] - np.cumsum(times) + times, times) + np.arange(times.sum())
            item = self.owner[entry]
            band = (np.repeat(at[i:i + (1 << 16)], times) - self.offset[entry]) // self.stride[item] + (1 << 20)
            key, total = np.unique(np.concatenate([item << 40 | band, item << 40 | (band - 1)]), return_counts=True)
            keys.append(key)
            totals.append(total)
        if keys:
            key, which = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(which, np.concatenate(totals))
            for k in key[total >= self.needed[key >> 40]].tolist():
                yield k >> 40, (k & (1 << 40) - 1) - (1 << 20)

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """For each text the (item id, edits, position) of its items, the closest occurrence of each."""
        best: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        if not self.ids or not texts:
            return [[] for _ in texts]
        letters, at = fold("\0".join(texts))
        begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        rows = np.searchsorted(begins, at, "right") - 1
        for item, band in self._bands(_grams(letters)):
            own, stride = self.letters[item], int(self.stride[item])
            start, margin = band * stride, int(self.edits[item])
            for row in np.unique(rows[max(0, start - margin):start + 2 * stride + len(own) + margin]).tolist():
                low, high = np.searchsorted(rows, [row, row + 1])
                edits = band_edits(own, letters[low:high], start - int(low) - margin, 2 * (stride + margin))
                known = best[row].get(self.ids[item])
                if edits <= margin and (known is None or edits < known[0]):
                    best[row][self.ids[item]] = edits, int(at[min(max(start, low), high - 1)] - begins[row])
        return [[(i, *found[i]) for i in sorted(found)] for found in best]


def _finder(items: Items):
    @F.pandas_udf(ArrayType(ArrayType(LongType())))
    def of(texts: pd.Series) -> pd.Series:
        out, block, size = [], [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= _BLOCK_CHARS:
                out += items.find(block)
                block, size = [], 0
        return pd.Series(out + items.find(block), dtype=object)

    return of


def _slices(benchmark: DataFrame, edit_rate: float, slice_chars: int) -> Iterator[tuple[Items, bool]]:
    """Yield the items in slices of about ``slice_chars`` characters, and whether more follow."""
    part, size = [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null").distinct().toLocalIterator():
        if size >= slice_chars:
            yield Items(part, edit_rate), True
            part, size = [], 0
        part.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
    yield Items(part, edit_rate), False


def _found(text: Column | str, items: Items) -> Column:
    return _finder(items)(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, slice_chars: int = SLICE_CHARS) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Returns doc_id, item_id, ``edits`` and ``position``, about where in the text
    the item begins. ``edit_rate`` is the share of an item's letters and digits
    that may be changed; items too short for that may have fewer edits, and items
    with under Q letters and digits are too short to be told from chance. Null
    and empty texts hold nothing, repeated rows are each reported, items with one
    id and different texts count as that id.

    Each slice of the benchmark but the last is searched for, and its findings are
    written, before the next one is read, so only one is held at a time.
    """
    parts = []
    for items, more in _slices(benchmark, edit_rate, slice_chars):
        found = (docs.select("doc_id", F.explode(_found("text", items)).alias("hit"))
                 .select("doc_id", *[F.col("hit")[i].alias(n) for i, n in enumerate(("item_id", "edits", "position"))]))
        parts.append(written(found, "leaks") if more else found)
    return reduce(DataFrame.unionAll, parts)


def decontaminate(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, slice_chars: int = SLICE_CHARS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; see :func:`contaminated`."""
    for items, more in _slices(benchmark, edit_rate, slice_chars):
        docs = docs.where(F.size(F.coalesce(_found("text", items), F.array())) == 0)
        docs = written(docs, "clean") if more else docs
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
