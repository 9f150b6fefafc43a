"""Remove long strings that occur more than once in a corpus, to the byte.

A suffix array would put all suffixes that share their first ``length`` bytes
next to each other. Only that prefix matters here, so a suffix is sorted by the
name (a 64-bit hash) of a prefix of fixed length, and two rounds find the
neighbours:

1. Suffixes at the positions of a difference cover are named by a shorter prefix
   and sorted. For any two positions the cover has a common step that leads to
   sampled positions from both, so wherever two strings of full length are equal,
   two sampled names are.
2. The remaining suffixes are merged in, but only those that start shortly before
   a repeated sample. They are sorted by the name of their full prefix, and equal
   neighbours mark the bytes to remove.

Documents are handled in groups of neighbouring ids. A group sends each distinct
name once, so copies within it cost nothing, and hears back which of them occur again:
by half the name in the first round, which only selects, and by one bit in the second. It
names its strings anew to read the answers, which costs less than sending names back.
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
from cinebias.llm.tokens import mix, powers, text_blocks

# A perfect difference set: every number below PERIOD is a difference of two members.
PERIOD = 133
COVER = [0, 1, 8, 21, 39, 43, 48, 54, 73, 105, 117, 131]
_BASE = 0xC2B2AE3D27D4EB4F
_INVERSE = pow(_BASE, -1, 1 << 64)


class Names:
    """Names of all prefixes in a block of rows."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.n, self.offsets = len(data), offsets
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, self.n), out=self.sums[1:])
        self.back = powers(_INVERSE, self.n)

    def starts(self, length: int) -> np.ndarray:
        """The positions from which ``length`` bytes fit into the row."""
        sizes = np.diff(self.offsets)
        room = np.repeat(self.offsets[1:], sizes) - np.arange(self.n)
        return np.flatnonzero(room >= length)

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[starts + length] - self.sums[starts]) * self.back[starts])

    def sampled(self, length: int) -> np.ndarray:
        """Positions of the difference cover, counted from the row's start."""
        starts = self.starts(length)
        rows = np.searchsorted(self.offsets, starts, "right") - 1
        return starts[np.isin((starts - self.offsets[rows]) % PERIOD, COVER)]


def _pack(names: np.ndarray) -> bytes:
    """Sorted names as the steps between them, byte by byte, so that the shuffle can compress the high bytes."""
    return np.diff(names, prepend=names.dtype.type(0)).view(np.uint8).reshape(-1, names.itemsize).T.tobytes()


def _unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T)
    return np.cumsum(steps.view(kind).ravel(), dtype=kind)


def _half(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(32)).astype(np.uint32)


def _among(names: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which names are in ``known`` (sorted)."""
    if not len(known):
        return np.zeros(len(names), bool)
    maybe, shift = np.zeros(1 << 22, bool), known.dtype.type(8 * known.itemsize - 22)
    maybe[known >> shift] = True
    hit = np.flatnonzero(maybe[names >> shift])
    place = np.minimum(np.searchsorted(known, names[hit]), len(known) - 1)
    out = np.zeros(len(names), bool)
    out[hit[known[place] == names[hit]]] = True
    return out


def _distinct(names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names of a group in order, and how often it has each."""
    return np.unique(np.concatenate(names) if names else np.empty(0, np.uint64), return_counts=True)


def _messages(group: int, names: list[np.ndarray], slots: int) -> pa.RecordBatch:
    """A group's distinct names by slot, each with whether the group has it more than once; ``first`` is the place of a slot's first name."""
    distinct, counts = _distinct(names)
    slot = (((distinct >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)).astype(np.int32)
    found, begin = np.unique(slot, return_index=True)
    cuts = list(zip(begin.tolist(), [*begin[1:].tolist(), len(distinct)]))
    return pa.record_batch([pa.array(found), pa.array(np.full(len(found), group)), pa.array(begin),
                            pa.array([_pack(distinct[a:b]) for a, b in cuts], pa.binary()),
                            pa.array([np.packbits(counts[a:b] > 1).tobytes() for a, b in cuts], pa.binary())], ["slot", "group", "first", "names", "twice"])


_MESSAGE = "slot INT, group LONG, first LONG, names BINARY, twice BINARY"
_REPLY = "group LONG, first LONG, halves BINARY, again BINARY"


def _shared(rows: pd.DataFrame, whole_groups: bool) -> pd.DataFrame:
    """For each group which names of this slot it or others repeat.

    A message of a whole group is answered with a bit per name, one of a part
    of a group with the first half of each name.
    """
    parts = [_unpack(x) for x in rows["names"]]
    twice = [np.unpackbits(np.frombuffer(t, np.uint8), count=len(p)).astype(bool) for t, p in zip(rows["twice"], parts)]
    every = np.sort(np.concatenate(parts + [p[t] for p, t in zip(parts, twice)]))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    hits = np.split(_among(np.concatenate(parts), repeated), np.cumsum([len(p) for p in parts])[:-1])  # one look-up for all messages
    out = [(g, first, None, np.packbits(hit).tobytes()) if whole_groups else (g, first, _pack(np.unique(_half(p[hit]))), None)
           for g, first, p, hit in zip(rows["group"], rows["first"], parts, hits) if hit.any()]
    return pd.DataFrame(out, columns=["group", "first", "halves", "again"])


def _column(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _selected(replies: pa.Table) -> np.ndarray:
    """The first halves of a group's sampled names that occur again."""
    halves = [_unpack(x, np.uint32) for x in replies["halves"].to_pylist() if x is not None]
    return np.unique(np.concatenate(halves)) if halves else np.empty(0, np.uint32)


def _confirmed(names: list[np.ndarray], replies: pa.Table) -> np.ndarray:
    """Those of a group's full names that occur again."""
    places = [first + np.flatnonzero(np.unpackbits(np.frombuffer(again, np.uint8)))
              for first, again in zip(replies["first"].to_pylist(), replies["again"].to_pylist()) if again is not None]
    return _distinct(names)[0][np.sort(np.concatenate(places))] if places else np.empty(0, np.uint64)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each group as one compressed message."""
    for batch in batches:
        group, docs = batch.column(0).to_numpy(), batch.select(["doc_id", "text"])
        found = np.unique(group)
        parts = []
        for g in found:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(docs.take(pa.array(np.flatnonzero(group == g))))
            parts.append(sink.getvalue().to_pybytes())
        yield pa.record_batch([pa.array(found), pa.array(parts, pa.binary())], ["group", "docs"])


def _opened(messages: pa.Table) -> pa.Table:
    tables = [pa.ipc.open_stream(x.as_py()).read_all() for x in messages["docs"]]
    return pa.concat_tables(tables) if tables else pa.table({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())})


def remove_repeated(docs: DataFrame, length: int = 400, docs_per_group: int = 500, docs_per_slot: int = 1000) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts elsewhere.

    Needs doc_id and text; strings are bytes in UTF-8 and never cross documents,
    but may repeat within one. Returns doc_id, n_bytes, n_removed, n_spans (runs
    of removed bytes) and ``kept``, the remaining bytes. ``length`` must be over
    133. Null texts are empty. Repeated rows are copies of each other like any
    others, and rows without a doc_id take part. Further columns are ignored.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be over {PERIOD}")
    base = docs.select("doc_id", "text")
    n = base.count()
    slots, short = n // docs_per_slot + 1, length - PERIOD + 1
    sample_slots = n // (4 * docs_per_slot) + 1  # samples are few, and fewer slots mean fewer messages
    grouped = base.select(id_groups(base, n, docs_per_group).alias("group"), "doc_id", "text")

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column(0).to_numpy()
            for g in np.unique(group):
                own = batch.column(1).take(pa.array(np.flatnonzero(group == g)))
                blocks = (Names(data, offsets) for _, data, offsets in text_blocks(own))
                yield _messages(int(g), [names.at(names.sampled(short), short) for names in blocks], sample_slots)

    def suspects(texts: pa.Array, replies: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Each block's bytes and row offsets, where strings start that hold a repeated sample, and their names."""
        selected = _selected(replies)
        for _, data, offsets in text_blocks(texts):
            names = Names(data, offsets)
            at = names.sampled(short)
            before = np.zeros(names.n + 1, np.int64)  # repeated samples before each position
            before[at[_among(_half(names.at(at, short)), selected)] + 1] = 1
            before = np.cumsum(before)
            starts = names.starts(length)
            starts = starts[before[starts + PERIOD] > before[starts]]
            yield data, offsets, starts, names.at(starts, length)

    def candidates(messages: pa.Table, replies: pa.Table) -> pa.Table:
        found = [names for *_, names in suspects(_column(_opened(messages)["text"]), replies)]
        return pa.Table.from_batches([_messages(messages["group"][0].as_py() if len(messages) else 0, found, slots)])

    def cut(messages: pa.Table, replies: pa.Table) -> pa.Table:
        texts, rows = _opened(messages), []
        blocks = list(suspects(_column(texts["text"]), replies))
        known = _confirmed([names for *_, names in blocks], replies)
        for data, offsets, starts, names in blocks:
            starts = starts[_among(names, known)]
            cover = np.zeros(len(data) + 1, np.int64)
            cover[starts] += 1
            cover[starts + length] -= 1
            gone = np.cumsum(cover)[:-1] > 0
            for a, b in zip(offsets[:-1], offsets[1:]):
                part = gone[a:b]
                rows.append((int(b - a), int(part.sum()), int((part[1:] & ~part[:-1]).sum() + part[:1].sum()), data[a:b][~part].tobytes()))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.table([_column(texts["doc_id"]), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    def meet(sent: DataFrame, whole_groups: bool) -> DataFrame:
        shared = sent.groupBy("slot").applyInPandas(lambda rows: _shared(rows, whole_groups), _REPLY)
        return written(shared, "prefixes" if whole_groups else "samples")

    together = lambda replies: grouped.mapInArrow(_packed, "group LONG, docs BINARY").groupBy("group").cogroup(replies.groupBy("group"))
    first = meet(grouped.select("group", "text").mapInArrow(samples, _MESSAGE), False)
    second = meet(together(first).applyInArrow(candidates, _MESSAGE), True)
    return together(first.unionAll(second)).applyInArrow(cut, "doc_id LONG, n_bytes LONG, n_removed LONG, n_spans LONG, kept BINARY")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    out = remove_repeated(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
