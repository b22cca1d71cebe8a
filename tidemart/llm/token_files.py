"""Token ids in seekable files of independent zstandard frames.

A file is a row of frames, each compressed on its own, and a seek table in a
skippable frame at the end: per frame its compressed size, its size and the lower
half of the XXH64 of its contents.  Any zstandard tool reads the file as a whole;
this reader fetches the seek table and decompresses the frames it wants only.

A frame holds whole documents in ascending order of id: their number, their ids
(64 bits), their lengths (64 bits), and all their token ids (32 bits), all little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.bpe import CHUNKS, REMEMBERED, small_parts
from tidemart.llm.common import saved
from tidemart.llm.shared_files import new_file, new_folder, open_file

SEEK_FRAME, SEEK_FOOTER = 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
#: A frame is closed when its token ids take this many bytes.
FRAME_BYTES = 1 << 20
#: Words that go through the tokenizer as one text.
JOINED = 1000
FRAMES = "file string, part int, frame int, first_doc long, last_doc long, start long, n_tokens long"


class Corrupt(ValueError):
    """A frame's contents don't match the checksum in the seek table."""


class FrameWriter:
    def __init__(self, out):
        self.out, self.table, self.squeeze = out, [], zstandard.ZstdCompressor(level=3)

    def add(self, content: bytes) -> None:
        frame = self.squeeze.compress(content)
        self.out.write(frame)
        self.table.append(struct.pack("<III", len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        footer = struct.pack("<IBI", len(self.table), WITH_CHECKSUMS, SEEK_FOOTER)
        entries = b"".join(self.table)
        self.out.write(struct.pack("<II", SEEK_FRAME, len(entries) + len(footer)) + entries + footer)


class FrameReader:
    def __init__(self, file):
        self.file, end = file, file.size()
        file.seek(end - 9)
        count, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEK_FOOTER or flags != WITH_CHECKSUMS:
            raise Corrupt("no seek table with checksums at the end of the file")
        file.seek(end - 9 - 12 * count)
        self.table = np.frombuffer(file.read(12 * count), "<u4").reshape(count, 3).astype(np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.table[:, 0])])

    def frame(self, number: int) -> bytes:
        packed, size, checksum = self.table[number].tolist()
        self.file.seek(int(self.offsets[number]))
        content = zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=size)
        if len(content) != size or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise Corrupt(f"frame {number} doesn't match its checksum")
        return content


class WordTokenizer:
    """A byte-level tokenizer that encodes each distinct word of its texts once.

    The tokenizer must split at words like ``bpe.CHUNKS``, as byte-level ones do.
    Special tokens are neither added nor recognised.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        #: The number of bytes of each token; its name has a character for each.
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.sizes[i] = len(token)
        self.known: dict[str, bytes] = {}

    def learn(self, new: list[str]) -> None:
        """Adds the ids of new words to ``known``.

        Words that begin with a space stay apart when they are joined, so many go
        through the tokenizer as one text; the tokens' sizes tell where each ends.
        """
        new.sort(key=lambda w: w[0] == " " and len(w) > 1)
        alone = sum(not (w[0] == " " and len(w) > 1) for w in new)
        joined = [*new[:alone], *("".join(new[at : at + JOINED]) for at in range(alone, len(new), JOINED))]
        ids = [found.ids for found in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), "<u4", sum(map(len, ids)))
        bounds = np.cumsum([0, *(len(w.encode()) for w in new)])
        ends = np.concatenate([[0], np.cumsum(self.sizes[flat])])
        cuts = 4 * np.searchsorted(ends, bounds)
        data = flat.tobytes()
        self.known.update(zip(new, (data[a:b] for a, b in pairwise(cuts.tolist())), strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [CHUNKS.findall(text) for text in texts]
        self.learn(list(set(chain.from_iterable(split)) - self.known.keys()))
        return (b"".join(map(self.known.__getitem__, words)) for words in split)


@lru_cache(1)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_ids(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[tuple[int, bytes]]:
    """Document id and token ids of each row."""
    for part in small_parts(batches, "text"):
        texts = [t or "" for t in part.column("text").to_pylist()]
        yield from zip(part.column("doc_id").to_pylist(), word_tokenizer(definition).encode(texts), strict=True)


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Encodes ``docs`` and writes files in ascending order of doc_id; returns one row per frame.

    Columns: ``file``, ``part`` (the file's place in the order), ``frame``, the first
    and last doc_id, ``start`` (token ids in all frames before) and ``n_tokens``.
    ``end_id`` ends each document; a null or empty text has that id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    folder = folder or new_folder(docs.sparkSession, "tokens")
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows, held, size, start = [], [], 0, 0
        with new_file(folder, ".tokens.zst") as (address, out):
            frames = FrameWriter(out)

            def close_frame() -> None:
                nonlocal held, size, start
                ids, tokens = zip(*held, strict=True)
                lengths = [len(t) // 4 for t in tokens]
                frames.add(struct.pack(f"<I{len(ids)}q{len(ids)}Q", len(ids), *ids, *lengths) + b"".join(tokens))
                rows.append((address, TaskContext.get().partitionId(), len(rows), ids[0], ids[-1], start, sum(lengths)))
                held, size, start = [], 0, start + sum(lengths)

            for doc_id, tokens in token_ids(batches, definition):
                held.append((doc_id, tokens + end))
                size += len(tokens) + 4
                if size >= FRAME_BYTES:
                    close_frame()
            if held:
                close_frame()
            frames.close()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], [f.split()[0] for f in FRAMES.split(", ")]).cast(
                pa.schema([("file", pa.string()), ("part", pa.int32()), ("frame", pa.int32()), *((k, pa.int64()) for k in ("first_doc", "last_doc", "start", "n_tokens"))])
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    frames = saved(ordered.mapInArrow(write, FRAMES))
    files = frames.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return frames.join(files, "part").withColumn("start", F.col("start") + F.col("before")).select(*frames.columns)


def read_tokens(frames: DataFrame, doc_ids: tuple[int, int] | None = None) -> DataFrame:
    """The documents of ``frames``: doc_id, ``start``, ``n_tokens`` and ``token_ids`` as stored.

    With ``doc_ids``, the first and last id wanted, only the frames that can hold them are decompressed.
    """
    low, high = doc_ids or (None, None)
    if doc_ids:
        frames = frames.where((F.col("last_doc") >= low) & (F.col("first_doc") <= high))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, reader = None, None
        for batch in batches:
            for file, number, start in zip(*(batch.column(c).to_pylist() for c in ("file", "frame", "start")), strict=True):
                if file != opened:
                    opened, reader = file, FrameReader(open_file(file))
                content = reader.frame(number)
                (count,) = struct.unpack_from("<I", content)
                ids, lengths = np.frombuffer(content, "<i8", count, 4), np.frombuffer(content, "<i8", count, 4 + 8 * count)
                ends = np.cumsum(lengths)
                first = 4 + 16 * count
                tokens = [content[first + 4 * (b - n) : first + 4 * b] for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                found = pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(start + ends - lengths), pa.array(lengths), pa.array(tokens, pa.binary())],
                    ["doc_id", "start", "n_tokens", "token_ids"],
                )
                yield found.filter(pa.array((ids >= low) & (ids <= high))) if doc_ids else found

    files = max(1, frames.select("file").distinct().count())
    by_file = frames.select("file", "frame", "start").repartition(files, "file").sortWithinPartitions("file", "frame")
    return by_file.mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")


def with_crc32(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32`` in place of the ids."""
    return tokens.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
