"""Token ids in compressed blocks that can be read on their own.

A canonical Huffman code, limited in length, is made from the counts of all ids.
Blocks hold whole documents in ascending order; every block notes the bit offset of
each 256th token, so a reader decodes from all these places at once with one table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.work import stored

#: Longest code in bits, and tokens between two noted bit offsets.
LONGEST, SPAN = 20, 256
#: Tokens after which a block ends with the document.
BLOCK = 1 << 16
#: Remembered words, half of which are dropped when there are as many, and texts encoded at a time.
MOST_WORDS, TEXTS = 400_000, 5_000


#: Letters that every Unicode version knows as such; a token ends between one of them and a sign.
_LETTERS = "".join(chr(c) for c in range(0x250) if chr(c).isalpha())
_LETTER_ENDS = frozenset(c.encode()[-2:] for c in _LETTERS if ord(c) > 127)
_SIGNS = b".,;:!?*$%&#|<>()"
_PLAIN = re.compile(f"[{_LETTERS}]+")
#: Plain words encoded as one text.
_JOINED = 256


def _core(word: bytes) -> bytes:
    """A word without the signs at its end, if a letter comes before them."""
    core = word.rstrip(_SIGNS)
    return core if core[-1:].isalpha() or core[-2:] in _LETTER_ENDS else word


class _WordIds:
    """Ids of each word met so far. White space always ends a token, so words are encoded alone."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        # Tokens with the suffix of word ends, by id.
        suffix, vocabulary = getattr(self._tokenizer.model, "end_of_word_suffix", None), self._tokenizer.get_vocab()
        self._last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _encode(self, words: list[bytes]) -> None:
        """Learn words, those of letters only by many at a time."""
        plain, rest = [], []
        for word in words:
            (plain if word.isalpha() or _PLAIN.fullmatch(word.decode()) else rest).append(word)
        for at in range(0, len(plain), _JOINED):
            group = plain[at : at + _JOINED]
            (encoded,) = self._tokenizer.encode_batch_fast([b" ".join(group).decode()], add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            ends = (4 * (np.flatnonzero(self._last[ids]) + 1)).tolist()
            if len(ends) == len(group):
                self.known.update(zip(group, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
            else:  # a tokenizer that splits such words, or has no tokens of its own for their ends
                rest += group
        alone = self._tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(rest, alone))

    def learn(self, texts: list[list[bytes]]) -> None:
        """Make sure that all words of some texts are known."""
        words = dict.fromkeys(chain.from_iterable(texts))
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > MOST_WORDS // 2:
            self._older, self.known, new = self.known, {}, list(words)
        known, older = self.known, self._older
        known.update((w, older[w]) for w in new if w in older)
        # A word with signs at its end takes the ids of its letters and of the signs.
        parts = {w: _core(w) for w in new if w not in known}
        signed = [(w, core, w[len(core) :]) for w, core in parts.items() if len(core) < len(w)]
        alone = dict.fromkeys(parts.values())
        alone.update(dict.fromkeys(signs for _, _, signs in signed))
        self._encode([w for w in alone if w not in known])
        known.update((w, known[core] + known[signs]) for w, core, signs in signed)


@lru_cache(maxsize=1)  # a worker process keeps it from task to task
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def _text_ids(texts: pa.Array, memory: _WordIds, end: bytes) -> pa.Array:
    """Ids of some texts, each followed by ``end``; a word is looked up once for all of them."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    different = words.dictionary.cast(pa.binary()).to_pylist()
    memory.learn([different])
    ids = pa.array(list(map(memory.known.__getitem__, different)), pa.binary()).take(words.indices)
    ends = np.zeros(len(ids) + 1, np.int64)
    np.cumsum(pc.binary_length(ids), out=ends[1:])
    firsts = split.offsets.to_numpy()
    ends = ends[firsts - firsts[0]].tolist()
    data = memoryview(ids.buffers()[2] or b"")
    return pa.array([b"".join((data[a:b], end)) for a, b in zip(ends, ends[1:])], pa.binary())


def encode_words(docs: DataFrame, tokenizer_path: str, end_id: int, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the ids of each text and ``end_id``, as little-endian unsigned 32-bit integers.

    ``tokenizer_path`` is a tokenizer file, on every machine, whose tokens never span
    white space. A null text counts as empty. An existing ``ids_col`` is replaced.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = _word_ids(tokenizer_path)
        for texts in batches:
            for at in range(0, len(texts), TEXTS):
                yield _text_ids(texts.slice(at, TEXTS), memory, end)

    return docs.withColumn(ids_col, encode(text_col))


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code with at most ``longest`` bits (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    level, symbols = weights, [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        level = both[rank]
        symbols.append(rank < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for own in reversed(symbols):
        used = int(np.count_nonzero(own[:taken]))
        lengths[:used] += 1
        taken = 2 * (taken - used)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class HuffmanCode:
    """A canonical code: shorter codes first, equal lengths by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, sizes = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        spans = np.int64(1) << (LONGEST - sizes)  # of the table's entries that start with each code
        starts = np.cumsum(spans) - spans
        self._lengths = np.zeros(int(self.ids.max(initial=0)) + 1, np.uint32)
        self._codes = np.zeros_like(self._lengths)
        self._lengths[self.ids] = sizes
        self._codes[self.ids] = starts << (32 - LONGEST)  # from the highest bit on
        self._table = np.zeros(1 << LONGEST, np.int64)
        filled = np.repeat(self.ids << 8 | sizes, spans)
        self._table[: len(filled)] = filled

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of all ids, and the bit offset of every SPAN-th."""
        lengths = self._lengths[ids]
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        parts = []
        for at in range(0, len(ids), 1 << 14):
            codes = self._codes[ids[at : at + (1 << 14)]].astype(">u4")
            bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 4), axis=1)
            parts.append(bits[np.arange(32) < lengths[at : at + (1 << 14), None]])
        return np.packbits(np.concatenate(parts)).tobytes(), starts[::SPAN]

    def decode(self, bits: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """All ``n`` ids, one from each offset at a time."""
        data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.int64)
        ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        out, at, last = np.zeros((SPAN, len(offsets)), "<u4"), offsets.astype(np.int64), len(ahead) - 1
        for step in range(min(SPAN, n)):
            peek = ahead[np.minimum(at >> 3, last)] >> (32 - LONGEST - (at & 7)) & ((1 << LONGEST) - 1)
            found = self._table[peek]
            out[step] = found >> 8
            at += found & 255
        return out.T.reshape(-1)[:n]


def _blocks(batches: Iterator[pa.RecordBatch], code: HuffmanCode) -> Iterator[pa.RecordBatch]:
    before, docs, parts, size, part = 0, [], [], 0, 0

    def block() -> pa.RecordBatch:
        bits, offsets = code.encode(np.concatenate(parts))
        row = {"part": part, "first": before, "docs": docs, "sizes": [len(p) for p in parts], "offsets": offsets, "bits": bits}
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        schema = pa.schema(
            {"part": pa.int32(), "first": pa.int64(), "docs": pa.list_(batch.schema.field(1).type), "sizes": pa.list_(pa.int64()),
             "offsets": pa.list_(pa.int64()), "bits": pa.binary()}
        )
        for part, doc, ids in zip(*(c.to_pylist() for c in batch.columns)):
            docs.append(doc)
            parts.append(np.frombuffer(ids, "<u4"))
            size += len(parts[-1])
            if size >= BLOCK:
                yield block()
                before, docs, parts, size = before + size, [], [], 0
    if docs:
        yield block()


def write_token_ids(tokens: DataFrame, path: str) -> None:
    """Write the columns ``id`` and ``ids`` (binary, not null) in ascending order of id.

    ``path`` gets two folders of Parquet files: ``code`` (id, length) and ``blocks``.
    Only the counts of ids pass through the machine that starts the job; the
    vocabulary bounds them.
    """
    tokens = stored(tokens.select("id", "ids"), "ids", compression="zstd")  # half of their bytes are zero

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                if len(found) > len(total):
                    found[: len(total)] += total
                    total = found
                else:
                    total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["token", "n"])

    counts = tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toPandas()
    ids = counts["token"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    spark = tokens.sparkSession
    spark.createDataFrame(pd.DataFrame({"token": ids, "length": lengths}), "token long, length long").coalesce(1).write.parquet(os.path.join(path, "code"))
    code = HuffmanCode(ids, lengths)
    kind = tokens.schema["id"].dataType.simpleString()
    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id").select(F.spark_partition_id().alias("part"), "id", "ids")
    blocks = ordered.mapInArrow(
        lambda b: _blocks(b, code), f"part int, first long, docs array<{kind}>, sizes array<long>, offsets array<long>, bits binary"
    )
    blocks.write.parquet(os.path.join(path, "blocks"))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written files: id, start (ids of all documents before it), ids (binary)."""
    codebook = spark.read.parquet(os.path.join(path, "code")).toPandas()
    code = HuffmanCode(codebook["token"].to_numpy(np.int64), codebook["length"].to_numpy(np.int64))
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    kind = blocks.schema["docs"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, docs, sizes, offsets, bits = (c[row] for c in batch.columns)
                ends = np.cumsum(sizes.values.to_numpy())
                ids = code.decode(bits.as_py(), offsets.values.to_numpy(), int(ends[-1]))
                starts = ends - sizes.values.to_numpy()
                own = pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
                yield pa.record_batch([docs.values, pa.array(starts + first.as_py()), own], names=["id", "start", "ids"])

    # One row for each written partition: where its tokens start in the whole.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    placed = blocks.join(F.broadcast(parts), "part")
    columns = ((F.col("first") + F.col("ahead")).alias("first"), "docs", "sizes", "offsets", "bits")
    return placed.select(*columns).mapInArrow(documents, f"id {kind}, start long, ids binary")
