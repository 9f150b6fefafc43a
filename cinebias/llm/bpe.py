"""Byte-level BPE: exact encoding without running the merges, and decoding by table.

A piece of text is covered from the left with the longest tokens that an
Aho-Corasick automaton finds. Two neighbouring tokens are possible in a BPE
result only if no merge across their border would have come first; a table of
such pairs, filled as pairs occur, settles that. Where a pair is impossible, the
encoder takes a shorter token, and where none is left it steps back and marks the
position as a dead end, so no position is tried twice. A sequence whose
neighbours are all possible is the one that the merges produce.

Decoding copies the bytes of all ids from one long string by an offset table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level tokenizers split a text before they merge bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NEVER = 1 << 60
ID = np.dtype("<u4")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files: itself, or one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _Encoded(dict):
    """What has been encoded already; emptied when it is full, so that memory stays bounded."""

    def __init__(self, encode, size: int):
        self.encode, self.size = encode, size

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= 40:
            if len(self) >= self.size:
                self.clear()
            self[text] = ids
        return ids


class BytePairs:
    """One byte-level BPE vocabulary, read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str, remembered: int = 300_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        raw = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(merges)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b]) for a, b in merges}
        table = {i: raw(t) for t, i in vocab.items()}
        self.tokens = {t.decode("latin-1"): i for i, t in table.items()}
        self.length = {i: len(t) for i, t in table.items()}
        self.width = max(self.length.values())
        self.shorter = {i: next((self.tokens[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.tokens), -1)
                        for t, i in self.tokens.items()}
        self.spines: tuple[dict, dict] = {}, {}
        self.possible: dict[tuple[int, int], bool] = {}
        self.finder = ahocorasick.Automaton()
        for token, i in self.tokens.items():
            self.finder.add_word(token, i)
        self.finder.make_automaton()
        self.split = regex.compile(PIECES).findall
        self.inner_space = regex.compile(r"\s (?:\s|\Z)").search
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.around_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        def as_bytes(piece: str) -> bytes:
            ids = self.encode_piece(piece.encode().decode("latin-1"))
            return pack(f"<{len(ids)}I", *ids)

        self.pieces = _Encoded(as_bytes, remembered // 4)
        self.words = _Encoded(lambda word: self._pieces(" " + word), remembered)
        table |= {i: t.encode() for t, i in self.added.items()}
        lengths = np.array([len(table.get(i, b"")) for i in range(max(table) + 1)], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        self.bytes = np.frombuffer(b"".join(table.get(i, b"") for i in range(max(table) + 1)), np.uint8)

    def forget(self) -> None:
        """Free what texts have added to memory; Python workers outlive their tasks."""
        self.pieces.clear()
        self.words.clear()
        self.possible.clear()

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one end (0: left, 1: right) of a token's merge tree, each with the rank of the merge that takes it up."""
        spine, used = [(token, NEVER)], NEVER
        while token in self.parts:
            parts = self.parts[token]
            used, token = self.rank[parts], parts[side]
            spine.append((token, used))
        return spine

    def _fits(self, left: int, right: int) -> bool:
        """True if no merge across the border comes before those that build both tokens."""
        rank, lefts = self.rank.get, self.spines[0].get(right) or self.spines[0].setdefault(right, self._spine(right, 0))
        fits = True
        for x, used_x in self.spines[1].get(left) or self.spines[1].setdefault(left, self._spine(left, 1)):
            for y, used_y in lefts:
                merge = rank((x, y))
                if merge is not None and merge < used_x and merge <= used_y:
                    fits = False
                    break
            if not fits:
                break
        if len(self.possible) > 2_000_000:
            self.possible.clear()
        self.possible[left, right] = fits
        return fits

    def _longest(self, text: str, start: int) -> int:
        """The longest token at ``start``."""
        part = text[start:start + self.width]
        n = self.finder.longest_prefix(part)
        while (token := self.tokens.get(part[:n])) is None:
            n -= 1
        return token

    def encode_piece(self, text: str) -> list[int]:
        """The ids of one piece, which merges never leave; ``text`` has a letter for each byte."""
        out: list[int] = []
        last, possible, fits = -1, self.possible.get, self._fits
        for _, token in self.finder.iter_long(text):
            if last >= 0:
                good = possible((last, token))
                if not (fits(last, token) if good is None else good):
                    break
            out.append(token)
            last = token
        else:
            return out
        length, shorter = self.length, self.shorter
        at, dead = sum(length[t] for t in out), set()
        while True:
            while token >= 0:
                if at + length[token] not in dead:
                    good = possible((out[-1], token)) if out else True
                    if fits(out[-1], token) if good is None else good:
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += length[token]
                if at == len(text):
                    return out
                token = self._longest(text, at)
            else:
                dead.add(at)
                token = out.pop()
                at -= length[token]
                token = shorter[token]

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def _plain(self, text: str) -> bytes:
        """The ids of a text without added tokens.

        Pieces begin at every space that a word follows, so the text is cut
        there first and whole words are remembered. That fails only where a
        space stands inside a run of white space; such texts are cut in one go.
        """
        if self.inner_space(text):
            return self._pieces(text)
        first, *words = text.split(" ")
        return self._pieces(first) + b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if not self.added or not any(t in text for t in self.added):
            return self._plain(text)
        return b"".join(np.array([self.added[part]], ID).tobytes() if part in self.added else self._plain(part)
                        for part in self.around_added.split(text))

    def decode(self, ids: bytes, at_once: int = 1 << 16) -> str:
        """The text of ids; byte sequences that aren't UTF-8 become replacement characters."""
        numbers, parts = np.frombuffer(ids, ID), []
        for i in range(0, len(numbers), at_once):
            begin = self.offsets[numbers[i:i + at_once]]
            sizes = self.offsets[numbers[i:i + at_once] + 1] - begin
            ends = np.cumsum(sizes)
            parts.append(self.bytes[np.arange(ends[-1]) + np.repeat(begin - ends + sizes, sizes)].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> BytePairs:
    """The vocabulary of a file, built once in each Python process."""
    return BytePairs(path)


def _path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, tokenizer: str | None = None, decoded: bool = False) -> DataFrame:
    """doc_id and ``ids``: the token ids of the whole text, packed as little-endian 32-bit integers.

    ``tokenizer`` is a JSON file of a byte-level BPE that every executor can
    read; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR. A null or
    empty text has no ids. Repeated rows are each returned, a null doc_id stays
    null, and further columns are ignored. With ``decoded``, the column ``text``
    holds what the ids decode to, from the same Python worker: a second one per
    task, as :func:`decode` on top would start, needs as much memory again.
    """
    path = _path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [bpe.encode(t or "") for t in part.column(1).to_pylist()]
                columns = {"doc_id": part.column(0), "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["text"] = pa.array([bpe.decode(i) if i else "" for i in ids], pa.string())
                yield pa.record_batch(columns)
        bpe.forget()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id LONG, ids BINARY" + ", text STRING" * decoded)


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, the decoded ids; null ids decode to an empty text."""
    path = _path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [bpe.decode(i) if i else "" for i in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id LONG, ids BINARY, text STRING")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    both = encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), decoded=True)
    return both.select("doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
