"""Byte-level BPE as a transducer that is built while it runs.

Pair merging needs a whole piece before it can name the first token. But a sequence
of tokens is what merging gives exactly when each neighbouring pair is, so the last
token of every prefix follows from those before it. A state is the last token passed
on and the bytes whose tokens may still change; reading a byte leads to a next state
and passes on the tokens that every continuation shares. A token's greatest length
bounds what is held back. States and steps are made when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces that byte-pair merges never cross.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Steps and pairs of neighbours that are remembered; those met first are the most frequent.
MOST_STEPS = 80_000
#: Remembered pieces; half of them are dropped when there are as many.
MOST_PIECES = 520_000
#: Texts that are passed on at a time; a whole batch of long ones would fill a worker's memory.
TEXTS = 500


class _State:
    __slots__ = ("ends", "held", "steps")

    def __init__(self, ends: tuple[bytes | None, ...], held: bytes):
        self.held = held  # the bytes held back
        self.ends = ends  # the last token of each prefix of them, first that passed on before
        self.steps: dict[int, tuple[_State, bytes]] = {}


class Transducer:
    """Encodes one piece at a time with the given token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._prefixes = {t[:i] for t in ranks for i in range(len(t))}
        self._longest = max(map(len, ranks))
        self._parts: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._start = _State((None,), b"")
        self._n_steps = 0
        self._neighbours: dict[tuple[bytes | None, bytes], bool] = {}
        self._states = {(None, b""): self._start}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts that merging joins last to make a token; None if it never does."""
        known = self._parts.get(token, self)
        if known is not self:
            return known
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pairs = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not pairs:
                break
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        known = self._parts[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return known

    def _follows(self, left: bytes | None, right: bytes) -> bool:
        """Whether merging can leave ``right`` just after ``left`` (None: at the start).

        Both tokens are taken apart, latest merge first. If the parts that touch would
        have merged before the merge just undone, the two tokens never come about.
        """
        if len(right) > 1 and self._halves(right) is None:
            return False
        if left is None:
            return True
        ranks, limit = self.ranks, len(self.ranks) + 1
        while ranks.get(left + right, limit) >= limit:
            a = ranks[left] if len(left) > 1 else -1
            b = ranks[right] if len(right) > 1 else -1
            if a > b:
                limit, left = a, self._halves(left)[1]
            elif b >= 0:
                limit, right = b + 1, self._halves(right)[0]  # of equal merges the left one comes first
            else:
                return True
        return False

    def _ids(self, ends: tuple[bytes | None, ...], at: int) -> bytes:
        """Ids of the tokens that lead to a place."""
        out = []
        while at > 0:
            out.append(self.ranks[ends[at]])
            at -= len(ends[at])
        return struct.pack(f"<{len(out)}I", *reversed(out))

    def _step(self, state: _State, byte: int) -> tuple[_State, bytes]:
        held, ends = state.held + bytes([byte]), state.ends
        size = len(held)
        nearest = max(0, size - self._longest)
        for start in range(nearest, size):
            token = held[start:]
            if token in self.ranks:
                pair = ends[start], token
                follows = self._neighbours.get(pair)
                if follows is None:
                    follows = self._follows(*pair)
                    if len(self._neighbours) < MOST_STEPS:
                        self._neighbours[pair] = follows
                if follows:
                    ends += (token,)
                    break
        # Later tokens start where the rest may still grow into one. What lies before all
        # of those places is settled up to where their ways back meet.
        cut = size
        for at in range(nearest, size):
            if held[at:] in self._prefixes:
                while at != cut:
                    if at > cut:
                        at -= len(ends[at])
                    else:
                        cut -= len(ends[cut])
        key = (ends[cut], held[cut:])
        following = self._states.get(key) or _State(ends[cut:], held[cut:])
        step = following, self._ids(ends, cut) if cut else b""
        if self._n_steps < MOST_STEPS:  # later ones are made again when they are needed
            self._n_steps += 1
            self._states[key] = following
            state.steps[byte] = step
        return step

    def encode(self, piece: bytes) -> bytes:
        """Token ids of a piece, as little-endian unsigned 32-bit integers."""
        if piece in self.ranks:
            return struct.pack("<I", self.ranks[piece])
        state, out = self._start, []
        for byte in piece:
            state, tokens = state.steps.get(byte) or self._step(state, byte)
            if tokens:
                out.append(tokens)
        out.append(self._ids(state.ends, len(state.held)))
        return b"".join(out)


class _Pieces(dict):
    """Ids of each piece met so far; those of an older half stay if they are met again."""

    def __init__(self, transducer: Transducer):
        self._encode = transducer.encode
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MOST_PIECES // 2:
            self._older = dict(self)
            self.clear()
        ids = self._older.get(piece)
        ids = self[piece] = self._encode(piece.encode()) if ids is None else ids
        return ids


def _ranks(rank_file: bytes) -> dict[bytes, int]:
    """Ranks by token, from lines of base64 tokens and ranks."""
    return {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}


class Encoder:
    """Texts to token ids."""

    def __init__(self, rank_file: bytes):
        self._find = regex.compile(SPLIT).findall
        self._pieces = _Pieces(Transducer(_ranks(rank_file)))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._find(text)))


class Decoder:
    """Token ids to texts."""

    def __init__(self, rank_file: bytes):
        self._bytes = {r: t for t, r in _ranks(rank_file).items()}

    def decode(self, ids: bytes, at_once: int = 65_536) -> Iterator[str]:
        """Text in parts; a character split between tokens waits for its last byte."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), 4 * at_once):
            part = np.frombuffer(ids[at : at + 4 * at_once], "<u4").tolist()
            yield decoder.decode(b"".join(map(self._bytes.__getitem__, part)))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=1)  # a worker process keeps it from task to task
def _encoder(rank_file: bytes) -> Encoder:
    return Encoder(rank_file)


@lru_cache(maxsize=1)
def _decoder(rank_file: bytes) -> Decoder:
    return Decoder(rank_file)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            yield batch.slice(at, TEXTS)


def _encoded(batches: Iterator[pa.Array], rank_file: bytes, keep: bool) -> Iterator[pa.Array]:
    coder = _encoder(rank_file)
    try:
        for some in _slices(batches):  # one text at a time becomes a Python object
            yield pa.array([coder.encode(t.as_py()) if t.is_valid else b"" for t in some], pa.binary())
    finally:
        if not keep:
            _encoder.cache_clear()
            pa.default_memory_pool().release_unused()


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids", keep: bool = True) -> DataFrame:
    """Add the token ids of each text, as little-endian unsigned 32-bit integers (binary).

    ``ranks_path`` is a vocabulary file on the machine that starts the job. A null text
    has no ids (empty, not null). An existing column named ``ids_col`` is replaced.
    With ``keep``, worker processes keep what they have learned for their next task. An
    executor can have more of them than cores, after steps with several functions in
    Python; without ``keep``, only those at work hold that memory, and tasks take longer.
    """
    rank_file = _read(ranks_path)

    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encoded(texts, rank_file, keep)

    return docs.withColumn(ids_col, encode(text_col))


def decode_ids(tokens: DataFrame, ranks_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids; bytes that are no UTF-8 become U+FFFD.

    Null ids give an empty text. An existing column named ``text_col`` is replaced.
    """
    rank_file = _read(ranks_path)

    @F.arrow_udf("string")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _decoder(rank_file)
        for some in _slices(ids):
            yield pa.array(["".join(coder.decode(i.as_py())) if i.is_valid else "" for i in some], pa.string())

    return tokens.withColumn(text_col, decode(ids_col))
