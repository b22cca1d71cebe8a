"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

Merging joins, again and again, the two neighbours whose joined text has the best
score in the vocabulary.  The result can be found without merging the whole text:
it is the one sequence of pieces in which each two neighbours, merged on their own,
stay the same two pieces.  An Aho-Corasick automaton lists the longest piece at
each place.  The encoder takes it if it fits the piece before, else a shorter one,
else it steps back and remembers that no sequence goes on from that place.

A text's words are encoded once each, since no piece goes from one to the next.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.bpe import small_parts

MARK = "▁"  # stands for a space in pieces
#: Parts of a text that pieces don't cross: a line feed, or a run without spaces and the spaces before it.
CHUNKS = re.compile(r"\n| *[^ \n]+| +")
#: Encoded chunks and judged pairs that a task remembers; neither changes a result.
REMEMBERED = 400_000

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


def text_of(data: memoryview) -> str:
    """Decoded bytes without the space that encoding puts before a text; U+FFFD for each byte that is no UTF-8."""
    return str(data[data[:1] == b" " :], "utf-8", "each_byte")


class Followers(dict):
    """Per piece, whether each other piece can follow it: merged anew, the two stay as they are."""

    def __init__(self, encoder: PieceEncoder, left: int | None = None):
        self.encoder, self.left = encoder, left

    def __missing__(self, piece: int) -> Followers | bool:
        if self.left is None:
            found = Followers(self.encoder, piece)
        else:
            self.encoder.judged += 1
            pair = [self.encoder.text[self.left], self.encoder.text[piece]]
            found = self.encoder.unknown in (self.left, piece) or self.encoder.merged("".join(pair)) == pair
        self[piece] = found
        return found


class PieceEncoder:
    """The vocabulary of a SentencePiece BPE model, given as the bytes of its file.

    The model must fall back to bytes for unknown characters, put a space before a
    text, and leave the text as it is otherwise.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        known = SentencePieceProcessor(model_proto=model)
        if known.normalize(" ﬁ  ①\t") != f"{MARK * 2}ﬁ{MARK * 2}①\t":
            raise ValueError("the model changes texts before it encodes them")
        every = range(known.get_piece_size())
        self.end, self.unknown = known.eos_id(), known.unk_id()
        self.byte_ids = {int(known.id_to_piece(i)[1:-1], 16): i for i in every if known.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no piece for some bytes")
        special = {i for i in every if known.is_control(i) or known.is_unknown(i) or known.is_byte(i)}
        self.text = [" " if i in special else known.id_to_piece(i).replace(MARK, " ") for i in every]
        self.ids = {self.text[i]: i for i in every if i not in special}
        self.scores = {text: known.get_score(i) for text, i in self.ids.items()}
        #: What each id stands for in a text.
        self.bytes = [b"" if i in special else self.text[i].encode() for i in every]
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        crossing = any("\n" in text or " " in text.lstrip(" ") for text in self.ids)
        self.chunks = re.compile("(?s).+") if crossing else CHUNKS

        self.automaton = ahocorasick.Automaton()
        reached = {text: i for text, i in self.ids.items() if self.merged(text) == [text]}
        for text, i in reached.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        #: The longest piece that each piece begins with, besides itself.
        self.shorter: list[int | None] = [None] * len(every)
        for text, i in reached.items():
            self.shorter[i] = next((reached[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in reached), None)
        self.sizes = [len(text) for text in self.text]
        self.fits, self.judged = Followers(self), 0
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging: the best score first, then the leftmost pair."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(pairwise(parts)))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = ["".join(parts[-at : 2 - at])]
        return parts

    def backtracked(self, text: str) -> list[int]:
        """The pieces of ``text``; the unknown id for each character without one."""
        sizes, shorter, end_of_text = self.sizes, self.shorter, len(text)
        longest = [self.unknown] * end_of_text
        for last, piece in self.automaton.iter(text):  # longer ones end later
            longest[last + 1 - sizes[piece]] = piece
        failed, steps_back = bytearray(end_of_text // 8 + 1), 0  # a bit for each place from which no sequence goes on
        found: list[int] = []
        at, piece, fits = 0, longest[0], self.fits[self.unknown]
        while True:
            end = at + sizes[piece]
            if fits[piece] and not (steps_back and failed[end >> 3] >> (end & 7) & 1):
                found.append(piece)
                if end == end_of_text:
                    return found
                at, fits, piece = end, self.fits[piece], longest[end]
                continue
            piece = shorter[piece]
            while piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                steps_back += 1
                piece = found.pop()
                at -= sizes[piece]
                fits = self.fits[found[-1] if found else self.unknown]
                piece = shorter[piece]

    def learn(self, new: list[str]) -> None:
        """Adds the ids of new chunks to ``known``."""
        if self.judged > REMEMBERED:
            self.fits, self.judged = Followers(self), 0
        flat, ends = [], [0]
        for chunk in new:
            found = self.backtracked(chunk)
            if self.unknown in found:
                at = 0
                for piece in found:
                    flat += [self.byte_ids[b] for b in chunk[at].encode()] if piece == self.unknown else [piece]
                    at += self.sizes[piece]
            else:
                flat += found
            ends.append(4 * len(flat))
        data = np.array(flat, "<i4").tobytes()
        self.known.update(zip(new, (data[a:b] for a, b in pairwise(ends)), strict=True))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit integers, without an end id."""
        if not text:
            return b""
        chunks = self.chunks.findall(" " + text.replace(MARK, " "))
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        self.learn(list({c for c in chunks if c not in known}))
        return b"".join(map(known.__getitem__, chunks))


@lru_cache(1)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encoded(docs: DataFrame, model_path: str, text_col: str = "text", with_end: bool = True) -> DataFrame:
    """``docs`` plus ``token_ids``, the ids of the whole text, with the model's end id last.

    A null or empty text has the end id alone; repeated rows stay.  Strings of
    special tokens in a text are ordinary text.  A column ``token_ids`` that ``docs``
    has already is replaced.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        end = np.array([pieces.end], "<i4").tobytes() if with_end else b""
        for part in small_parts(batches, text_col):
            ids = [pieces.encode(t or "") + end for t in part.column(text_col).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield part.append_column("token_ids", lists)

    docs = docs.drop("token_ids")
    return docs.mapInArrow(encode, docs.withColumn("token_ids", F.array().cast("array<int>")).schema)


def decoded(tokens: DataFrame, model_path: str) -> DataFrame:
    """``tokens`` with ``decoded``, the text that ``token_ids`` stand for, in place of ``token_ids``.

    The space that encoding puts before a text is taken off again.  Bytes that are
    no UTF-8 give one U+FFFD each; null ids give an empty text.
    """
    with open(model_path, "rb") as f:
        meanings = encoder(f.read()).bytes

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meaning = pa.array(meanings, pa.large_binary())
        for batch in batches:
            ids = pa.chunked_array([batch.column("token_ids")]).combine_chunks().fill_null([])
            each = meaning.take(ids.flatten())
            starts = np.frombuffer(each.buffers()[1], np.int64, len(each) + 1)
            data = memoryview(each.buffers()[2] or b"")
            ends = starts[np.cumsum([0, *ids.value_lengths().to_pylist()])].tolist()
            texts = [text_of(data[a:b]) for a, b in pairwise(ends)]
            yield batch.drop_columns(["token_ids"]).append_column("decoded", pa.array(texts, pa.string()))

    return tokens.mapInArrow(decode, tokens.drop("token_ids", "decoded").withColumn("decoded", F.lit("")).schema)
