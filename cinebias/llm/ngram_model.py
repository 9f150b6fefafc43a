"""A trigram language model over the whole corpus, run as a weighted backoff automaton.

The automaton has a state for every known word and every known pair of words, and
a root. An arc from a state carries the probability of a token that followed it in
training. Where there is no such arc, a failure arc leads, at a cost, to the state
of one word less, and from a word to the root, which has an arc for every token.
Reading a text from the left moves from state to state and adds up the weights.

The cost of leaving a state depends on how often the state occurred. Its scale comes
from the counts themselves: it makes the model expect as many new n-grams as there
are n-grams that occur only once.

Counts come from all training documents, and the model is never in one place.
Documents are handled in groups of neighbouring ids. Each group lists its own
distinct n-grams; these meet by hash, and every group gets back the counts of its
own n-grams as far as other groups add to them. So each group builds exactly the
part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinebias.llm.groups import id_groups
from cinebias.llm.scratch import written
from cinebias.llm.tokens import WORDS, mix, token_pieces

END = np.uint64(0x5BD1E9955BD1E994)  # the token after the last word
ORDERS = 3
GROWTH = 0.7  # a state seen c times has had about c**0.7 different followers, as in most prose
_DETAIL = (56, 40, 40)  # bits that tell words, pairs and triples of one slot apart
_PENDING = 1 << 22


def ngrams(texts: pa.Array) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield the hashes of all tokens, of the pairs and of the triples that end with each, and the tokens' rows.

    Each row has an end after its words. Where a row has no pair or triple yet, its
    hash is 0. Long texts come in several pieces, each aware of the words before it.
    """
    open_row, carried, carried_rows = 0, np.empty(0, np.uint64), np.empty(0, np.int64)

    def piece(words: np.ndarray, rows: np.ndarray, last: int) -> tuple[list[np.ndarray], np.ndarray]:
        nonlocal open_row, carried, carried_rows
        ended = np.arange(open_row, last)
        ends = np.searchsorted(rows, ended, "right")
        tokens = np.concatenate([carried, np.insert(words, ends, END)])
        rows = np.concatenate([carried_rows, np.insert(rows, ends, ended)])
        found, same = [tokens], rows[1:] == rows[:-1]
        for _ in range(1, ORDERS):
            longer, shorter = np.zeros_like(tokens), found[-1][:-1]
            longer[1:] = np.where(same & (shorter != 0), mix(shorter * np.uint64(31) + tokens[1:]), np.uint64(0))
            found.append(longer)
        skip = len(carried)
        open_row, carried, carried_rows = last, tokens[1 - ORDERS:], rows[1 - ORDERS:]
        return [hashes[skip:] for hashes in found], rows[skip:]

    for words, rows in token_pieces(texts, WORDS):
        if len(words):
            yield piece(words, rows, int(rows[-1]))
    yield piece(np.empty(0, np.uint64), np.empty(0, np.int64), len(texts))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    names, place = np.unique(np.concatenate([names for names, _ in parts]), return_inverse=True)
    return names, np.bincount(place, np.concatenate([counts for _, counts in parts]), len(names)).astype(np.int64)


class Counts:
    """The distinct n-grams of a group of texts, in order, with their training counts.

    An n-gram's name is the top of its hash: ``slot_bits`` that say where it meets
    those of other groups, then the bits that tell it apart there.
    """

    def __init__(self, texts: pa.Array, trained: np.ndarray, slot_bits: int):
        self.detail = [min(bits, 64 - slot_bits) for bits in _DETAIL]
        self.drop = [np.uint64(64 - slot_bits - bits) for bits in self.detail]
        parts, pending, limit = [[] for _ in range(ORDERS)], 0, _PENDING
        for found, rows in ngrams(texts):
            for order, hashes in enumerate(found):
                real = hashes != 0
                parts[order].append((hashes[real] >> self.drop[order], trained[rows[real]].astype(np.int64)))
            pending += len(rows)
            if pending > limit:
                parts = [[_merged(part)] for part in parts]
                pending = len(parts[-1][0][0])
                limit = pending + max(pending, _PENDING)
        self.names, self.counts = map(list, zip(*map(_merged, parts)))

    def slots(self, order: int) -> tuple[list[int], list[int]]:
        """The slots that an order's names fall into, and where each begins, with the end of the last."""
        high = self.names[order] >> np.uint64(self.detail[order])
        slots, begin = np.unique(high, return_index=True)
        return slots.tolist(), [*begin.tolist(), len(high)]

    def of(self, order: int, hashes: np.ndarray) -> np.ndarray:
        """The counts of n-grams that the group holds; 0 where the hash is 0."""
        out, real = np.zeros(len(hashes), np.int64), hashes != 0
        out[real] = self.counts[order][np.searchsorted(self.names[order], hashes[real] >> self.drop[order])]
        return out


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs, all first bytes before all second ones, so that they compress well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(packed: bytes, size: int) -> np.ndarray:
    out = np.zeros((size, 8), np.uint8)
    if size:
        out[:, :len(packed) // size] = np.frombuffer(packed, np.uint8).reshape(-1, size).T
    return out.view("<u8").ravel()


def _group_counts(slot_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, trained = batch.column(0).to_numpy(), np.asarray(batch.column(1).to_pylist(), bool)
            for g in np.unique(group):
                own = np.flatnonzero(group == g)
                found = Counts(batch.column(2).take(pa.array(own)), trained[own], slot_bits)
                for order, (names, counts) in enumerate(zip(found.names, found.counts)):
                    slots, edges = found.slots(order)
                    low = names & np.uint64((1 << found.detail[order]) - 1)
                    cut = list(zip(edges, edges[1:]))
                    yield pa.record_batch({
                        "ngram": pa.array([order] * len(slots), pa.int32()), "slot": pa.array(slots, pa.int64()), "grp": pa.array([int(g)] * len(slots), pa.int64()),
                        "size": pa.array([b - a for a, b in cut], pa.int64()),
                        "names": pa.array([_pack(np.diff(low[a:b], prepend=np.uint64(0))) for a, b in cut], pa.binary()),
                        "counts": pa.array([_pack(counts[a:b]) for a, b in cut], pa.binary())})
    return run


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """Total the counts of one slot; tell each group those that aren't just its own, and sum up the slot.

    A group knows its n-grams, so a bit for each says whether a total follows. The
    slot's sums are the number of n-grams and of their occurrences by binary
    magnitude of the count.
    """
    order, slot = int(rows["ngram"].iloc[0]), int(rows["slot"].iloc[0])
    names = np.concatenate([np.cumsum(_unpack(x, n), dtype=np.uint64) for x, n in zip(rows["names"], rows["size"])])
    own = np.concatenate([_unpack(x, n) for x, n in zip(rows["counts"], rows["size"])]).astype(np.int64)
    distinct, place = np.unique(names, return_inverse=True)
    total = np.bincount(place, own, len(distinct)).astype(np.int64)
    magnitude = np.frexp(total[total > 0].astype(float))[1] - 1
    types, mass = np.bincount(magnitude), np.bincount(magnitude, total[total > 0])
    out = [(order, slot, None, None, None, m, int(types[m]), int(mass[m])) for m in np.flatnonzero(types).tolist()]
    ends = rows["size"].cumsum()
    for group, members in rows.groupby("grp").indices.items():
        theirs, ours = (np.concatenate([x[ends[i] - rows["size"][i]:ends[i]] for i in members]) for x in (place, own))
        if len(members) > 1:  # the group's texts came in several batches
            theirs, ours = _merged([(theirs, ours)])
        more = total[theirs] != ours
        if more.any():
            out.append((order, slot, group, np.packbits(more).tobytes(), _pack(total[theirs][more]), None, None, None))
    return pd.DataFrame(out, columns=["ngram", "slot", "grp", "more", "counts", "magnitude", "types", "mass"]).astype(
        {"grp": "Int64", "magnitude": "Int64", "types": "Int64", "mass": "Int64"})


def backoff_scale(types: np.ndarray, mass: np.ndarray, once: int) -> float:
    """The scale of the cost of leaving a state, so that the model expects ``once`` new n-grams.

    ``types`` and ``mass`` are the number of states and of their occurrences by
    magnitude. ``once`` counts the n-grams of the next order that occur only once:
    each would be new if its one occurrence were left out.
    """
    count = mass[types > 0] / types[types > 0]
    low, high = 1e-3, 1e6
    for _ in range(60):
        scale = (low * high) ** 0.5
        prior = scale * count ** GROWTH
        low, high = (scale, high) if (mass[types > 0] * prior / (count + prior)).sum() < once else (low, scale)
    return scale


class Automaton:
    """The states and arcs that a group of texts can reach."""

    def __init__(self, counts: Counts, n: int, types: int, scales: list[float]):
        self.counts, self.n, self.types, self.scales = counts, n, types, scales

    def traverse(self, found: list[np.ndarray], before: list[int]) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Each token's count, the weight that reading it adds, and the states reached at the end.

        The state before a token is the longest known n-gram that ends there. It
        depends on the last words only, so all positions move at once: from the root
        upwards, each state either has an arc for the token or passes on what the
        shorter state gives, at the cost of its failure arc. ``before`` holds how
        often the states reached by the previous piece occurred.
        """
        seen = arcs = self.counts.of(0, found[0])
        unknown = 0.5 * self.types / self.n if self.n else 1.0  # half a count of each word goes to unknown ones
        weight = np.where(seen > 0, (seen - 0.5) / max(self.n, 1), unknown)
        reached = []
        for order, scale in enumerate(self.scales, 1):
            state = np.concatenate([before[order - 1:order], arcs[:-1]])
            reached.append(int(arcs[-1]))
            state[found[order] == 0] = 0
            arcs = self.counts.of(order, found[order])
            prior = scale * np.maximum(state, 1) ** GROWTH
            weight = np.where(state > 0, (arcs + prior * weight) / (state + prior), weight)
        return seen, np.log10(weight), reached


def score(docs: DataFrame, held_out, docs_per_group: int = 1000, docs_per_slot: int = 5000) -> DataFrame:
    """Score whole texts with a model learnt from all rows that aren't ``held_out``.

    Needs doc_id and text. Returns doc_id, held_out, n_tokens (words and one end),
    n_known (tokens that occur in training), train_tokens, base_score (log10 of
    the text under single words with half a count added to each) and score (log10
    under the automaton).

    Null and empty texts consist of the end alone. A row whose held_out is null is
    learnt from. Repeated rows count each time and are each returned. Further
    columns are ignored. With no training rows all words are unknown, at no cost.

    N-grams are known by hashes. Two different pairs or triples share a count with a
    chance of about one in a million each, whatever the size of the corpus.
    """
    base = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    n_docs = base.count()
    slot_bits = (n_docs // docs_per_slot).bit_length()
    grouped = base.select(id_groups(base, n_docs, docs_per_group).alias("grp"), "doc_id", "held_out", "text")
    met = written(grouped.select("grp", ~F.col("held_out"), "text")
                  .mapInArrow(_group_counts(slot_bits), "ngram INT, slot LONG, grp LONG, size LONG, names BINARY, counts BINARY")
                  .groupBy("ngram", "slot")
                  .applyInPandas(_meet, "ngram INT, slot LONG, grp LONG, more BINARY, counts BINARY, magnitude INT, types LONG, mass LONG"), "counts")
    types, mass = np.zeros((ORDERS, 64), np.int64), np.zeros((ORDERS, 64), np.int64)
    for r in met.where("grp is null").groupBy("ngram", "magnitude").agg(F.sum("types").alias("types"), F.sum("mass").alias("mass")).collect():
        types[r.ngram, r.magnitude], mass[r.ngram, r.magnitude] = r.types, r.mass
    n, known_words = int(mass[0].sum()), int(types[0].sum())
    scales = [backoff_scale(types[order - 1], mass[order - 1], int(types[order, 0])) for order in range(1, ORDERS)]

    def read(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        held, column = texts["held_out"].to_numpy(bool), pa.array(texts["text"], pa.large_string(), from_pandas=True)
        counts = Counts(column, ~held, slot_bits)
        begin = [{slot: part for slot, *part in zip(slots, edges, edges[1:])} for slots, edges in map(counts.slots, range(ORDERS))]
        for order, slot, more, totals in zip(known["ngram"], known["slot"], known["more"], known["counts"]):
            first, stop = begin[order][slot]
            place = first + np.flatnonzero(np.unpackbits(np.frombuffer(more, np.uint8), count=stop - first))
            counts.counts[order][place] = _unpack(totals, len(place))
        model, state = Automaton(counts, n, known_words, scales), [0] * (ORDERS - 1)
        sums = np.zeros((4, len(texts)))
        for found, rows in ngrams(column):
            if len(rows):
                seen, weight, state = model.traverse(found, state)
                first, size = rows[0], rows[-1] - rows[0] + 1
                for into, values in zip(sums, (None, seen > 0, np.log10((seen + 0.5) / (n + 0.5 * (known_words + 1))), weight)):
                    into[first:first + size] += np.bincount(rows - first, values, size)
        return pd.DataFrame({"doc_id": texts["doc_id"], "held_out": held, "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64),
                             "train_tokens": n, "base_score": sums[2], "score": sums[3]})

    return (grouped.groupBy("grp").cogroup(met.where("grp is not null").select("grp", "ngram", "slot", "more", "counts").groupBy("grp"))
            .applyInPandas(read, "doc_id LONG, held_out BOOLEAN, n_tokens LONG, n_known LONG, train_tokens LONG, base_score DOUBLE, score DOUBLE"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of them, chosen by a checksum of the id, is held out."""
    return score(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
