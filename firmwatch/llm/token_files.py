"""Token ids of documents in compact binary files.

Texts are tokenised, put in order and written to files in shared storage, one
per ordered partition.  All files share one frequency table, counted over every
token.  A file is a sequence of independent blocks::

    magic "TOKENS1\\n"
    blocks     5 uint32: tokens, states, words, checksum of the coded bytes, checksum of the tokens;
               then the states (uint64) and words (uint32), see ``range_coding``
    index      an Arrow stream: ``key`` and ``n_tokens`` of each document
    checkpoints  byte offset of each block (uint64)
    tail       3 uint64: offset of the index, offset of the checkpoints, checksum of the frequency table

All numbers are little-endian.  Every block but the last holds ``BLOCK_TOKENS``
tokens, so the block of any token, and its place, follow from the checkpoints.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmwatch.llm.range_coding import FrequencyTable, decode, encode
from firmwatch.llm.rows import annotate, read_file, utf8, write_file
from firmwatch.sources.store import durable

MAGIC = b"TOKENS1\n"
BLOCK_TOKENS = 1 << 20
_BLOCK = struct.Struct("<5I")
_TAIL = struct.Struct("<3Q")
#: Words whose token ids a task remembers.
_REMEMBERED = 800_000


#: Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))}
#: Runs of letters and of other characters, which the short way takes apart.
_PARTS = re.compile(rb"[A-Za-z\x80-\xff]+|[^A-Za-z\x80-\xff]+")
#: Bytes of words that always go the long way: digits, apostrophes, special tokens and letters beyond Latin ones.
_LONG_WAY = re.compile(rb"[0-9'<\xc9-\xff]")
_LATIN_END = 0x240


class TextEncoder:
    """Token ids of UTF-8 texts as little-endian 32-bit bytes.

    If the tokenizer drops white space and never joins words across it, each
    different word is tokenised once and remembered.  If it also parts words
    between letters and other marks, Latin words need no normalisation but lower
    case, and their parts go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        #: Ids of parts of words; a part alone can have other ids than the same characters as a word.
        self.parts: dict[bytes, bytes] = {}
        apart = [self._encode([w])[0] for w in (b"Some", b"words,", b"'s", b"2x")]
        self.by_word = self._encode([b"  Some \n words,\t's 2x "])[0] == b"".join(apart)
        marks = [c for c in map(chr, range(0x21, _LATIN_END)) if c.isalpha() or c.isascii()]
        tried = [f"No{c}{c}a".encode() for c in marks]
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.short_way = self.by_word and all(_LONG_WAY.search(t.content.encode()) for t in special)
        self.short_way = self.short_way and self._encode_words(tried) == self._encode(tried)

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _part_ids(self, part: bytes) -> bytes | None:
        """Ids of a run of Latin letters or of other marks; none if it needs the long way."""
        if not part.isascii():
            text = part.decode().lower()
            if not text.isalpha():
                return None
            part = text.encode()
        ids = [token.id for token in self.tokenizer.model.tokenize(part.lower().decode("latin-1").translate(_BYTE_LETTERS))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _short(self, word: bytes) -> bytes | None:
        if not self.short_way or _LONG_WAY.search(word):
            return None
        found = []
        for part in _PARTS.findall(word):
            ids = self.parts.get(part) or self._part_ids(part)
            if ids is None:
                return None
            self.parts[part] = ids
            found.append(ids)
        return b"".join(found)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        found = list(map(self._short, words))
        rest = iter(self._encode([w for w, ids in zip(words, found, strict=True) if ids is None]))
        return [next(rest) if ids is None else ids for ids in found]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        known = self.known
        out = []
        for text in texts:
            words = text.split()
            new = list({w for w in words if w not in known})
            if new:
                if len(known) > _REMEMBERED:
                    known.clear()
                    self.parts.clear()
                    new = list(set(words))
                known.update(zip(new, self._encode_words(new), strict=True))
            out.append(b"".join(map(known.__getitem__, words)))
        return out


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this process, with the words it remembers from earlier tasks."""
    return TextEncoder(tokenizer_json)


def tokenise(docs: DataFrame, tokenizer_path: str, order: list[Column], end_id: int) -> DataFrame:
    """``key`` and ``ids`` (compressed) of each document, sorted over all partitions.

    The texts are dealt by range first, so that they are tokenised only once.
    The result is kept in the checkpoint folder.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = docs.withColumns({f"_order{i}": c for i, c in enumerate(order)})
    by = [f"_order{i}" for i in range(len(order))]
    ordered = ordered.repartitionByRange(*by).sortWithinPartitions(*by).select(F.col("doc_id").alias("key"), "text")
    end = struct.pack("<I", end_id)

    def worker():
        encoder = text_encoder(definition.value)
        packer = zstandard.ZstdCompressor(level=1)

        def ids(rows: pa.StructArray) -> list[list]:
            return [[packer.compress(_narrow(found + end)) for found in encoder.encode(utf8(rows))]]

        return ids

    return durable(annotate(ordered, worker, "ids binary", ["key"]).select("row.key", "result.ids"))


def _narrow(ids: bytes) -> bytes:
    """All low bytes, then the next ones and so on: compresses better than whole numbers."""
    return np.frombuffer(ids, dtype=np.uint8).reshape(-1, 4).T.tobytes()


def _widen(kept: bytes) -> np.ndarray:
    """The token ids that ``_narrow`` packed."""
    planes = np.frombuffer(zstandard.decompress(kept), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def count_tokens(tokens: DataFrame) -> FrequencyTable:
    """The shared frequency table over every token; its size is bounded by the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for kept in batch.column(0).to_pylist():
                found = np.bincount(_widen(kept), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    partial = tokens.select("ids").mapInArrow(count, "token long, n long")
    rows = partial.groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 1, dtype=np.int64)
    counts[rows["token"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return FrequencyTable(counts)


def _checksum(table: FrequencyTable) -> int:
    return zlib.crc32(table.freq.tobytes())


class _Writer:
    def __init__(self, out: pa.NativeFile, table: FrequencyTable):
        self.out, self.table = out, table
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.offsets: list[int] = []
        out.write(MAGIC)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_TOKENS:
            joined = np.concatenate(self.waiting)
            whole = len(joined) // BLOCK_TOKENS * BLOCK_TOKENS
            for start in range(0, whole, BLOCK_TOKENS):
                self._block(joined[start : start + BLOCK_TOKENS])
            self.waiting, self.held = [joined[whole:]], len(joined) - whole

    def _block(self, ids: np.ndarray) -> None:
        states, words = encode(ids, self.table)
        coded = states.tobytes() + words.tobytes()
        self.offsets.append(self.out.tell())
        self.out.write(_BLOCK.pack(len(ids), len(states), len(words), zlib.crc32(coded), zlib.crc32(ids.tobytes())))
        self.out.write(coded)

    def finish(self, index: pa.Table) -> None:
        if self.held:
            self._block(np.concatenate(self.waiting))
        index_at = self.out.tell()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_table(index)
        self.out.write(sink.getvalue())
        checkpoints_at = self.out.tell()
        self.out.write(np.array(self.offsets, dtype="<u8").tobytes())
        self.out.write(_TAIL.pack(index_at, checkpoints_at, _checksum(self.table)))


def write_token_files(tokens: DataFrame, table: FrequencyTable, folder: str) -> DataFrame:
    """Write one file per partition of ``tokens`` and return ``part``, ``path`` and ``n_tokens`` of each.

    Each attempt of a task writes a file of its own; the returned list, kept in
    the checkpoint folder, names the attempts that count.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(table)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        out = writer = None
        keys: list[pa.Array] = []
        sizes: list[int] = []
        for batch in batches:
            if batch.num_rows and out is None:
                path, out = write_file(folder, f"tokens-{part:06d}")
                writer = _Writer(out, shared.value)
            keys.append(batch.column(0))
            for kept in batch.column(1).to_pylist():
                ids = _widen(kept)
                sizes.append(len(ids))
                writer.add(ids)
        if out is not None:
            index = pa.table({"key": pa.chunked_array(keys), "n_tokens": pa.array(sizes, pa.int64())})
            writer.finish(index)
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_tokens": sum(sizes)}])

    return durable(tokens.select("key", "ids").mapInArrow(write, "part long, path string, n_tokens long"))


def read_tokens(path: str, table: FrequencyTable) -> Iterator[tuple[object, np.ndarray]]:
    """Key and token ids of each document of a file, decoded block by block."""
    with read_file(path) as file:
        file.seek(file.size() - _TAIL.size)
        index_at, checkpoints_at, checksum = _TAIL.unpack(file.read(_TAIL.size))
        if checksum != _checksum(table):
            raise ValueError(f"{path} was written with another frequency table")
        file.seek(index_at)
        index = pa.ipc.open_stream(file.read(checkpoints_at - index_at)).read_all()
        offsets = np.frombuffer(file.read(file.size() - _TAIL.size - checkpoints_at), dtype="<u8")
        held = np.zeros(0, dtype=np.uint32)
        following = iter(offsets.tolist())
        for key, size in zip(index.column("key").to_pylist(), index.column("n_tokens").to_pylist(), strict=True):
            parts, missing = [held], size - len(held)
            while missing > 0:
                file.seek(next(following))
                block = _read_block(file, table)
                parts.append(block)
                missing -= len(block)
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield key, held[:size]
            held = held[size:]


def _read_block(file: pa.NativeFile, table: FrequencyTable) -> np.ndarray:
    n, states, words, coded_sum, token_sum = _BLOCK.unpack(file.read(_BLOCK.size))
    coded = file.read(8 * states + 4 * words)
    if zlib.crc32(coded) != coded_sum:
        raise ValueError("a token block is damaged")
    tokens = decode(n, np.frombuffer(coded, "<u8", states), np.frombuffer(coded, "<u4", words, 8 * states), table)
    if zlib.crc32(tokens.tobytes()) != token_sum:
        raise ValueError("a token block decodes to other tokens")
    return tokens


def token_digests(files: DataFrame, table: FrequencyTable, key_type: str = "long") -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (tokens of all documents before), ``n_tokens``, ``ids_crc32``."""
    shared = files.sparkSession.sparkContext.broadcast(table)
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = []
                for key, ids in read_tokens(path, shared.value):
                    rows.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                for at in range(0, len(rows), 10_000):
                    values = [pa.array(v) for v in zip(*rows[at : at + 10_000], strict=True)]
                    yield pa.RecordBatch.from_arrays([values[0].cast(pa.int64()), *values[1:]], ["doc_id", "start", "n_tokens", "ids_crc32"])

    dealt = placed.select("path", "start").repartition(max(1, files.count()), "path")
    return dealt.mapInArrow(read, f"doc_id {key_type}, start long, n_tokens long, ids_crc32 long")
