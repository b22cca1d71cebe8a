"""Byte-level BPE encoding by merge replay over the distinct words of a slice of the corpus.

A task reads its part of the corpus batch by batch.  The words that are new to it
are laid out side by side, once each, and an inverted index maps every mergeable
token pair to the positions where it stands.  The merges are then replayed in
rank order for all these words at once: each one visits the positions of its pair
and enters only the two pairs that it changes.  Documents are put together from
the encoded words, so a word costs its merges once, not once per occurrence.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode's white space.
WHITE = r"\t-\r \x85\xa0  -     　"
#: Parts of a text that the split pattern never crosses: a run without white space and one space before it, or white space.
CHUNKS = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: The split pattern of the vocabulary; each match is encoded on its own.
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

#: Words replayed together, and encoded words remembered by a task; neither changes a result.
REPLAYED, REMEMBERED = 100_000, 300_000
GAP = 1 << 17  # stands between words; no pair holds it
NEVER = 1 << 40
#: Bytes of text that a task holds at a time, besides a longer text.
PIECE = 8 << 20


class MergeReplay:
    def __init__(self, ranks: dict[bytes, int]):
        self.ids = np.array([ranks[bytes([b])] for b in range(256)])
        #: Each pair of tokens whose bytes together are a token, in ascending order, and that token's rank.
        pairs = sorted(
            (ranks[t[:k]] << 18 | ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks
        )
        self.pairs, self.ranks = np.array([*pairs, (1 << 62, NEVER)]).T.copy()
        self.known: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each two tokens, ``NEVER`` where there is none."""
        pair = left << 18 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def replay(self, found: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        data = np.frombuffer(b"\0" + b"\0".join(found) + b"\0", np.uint8)
        gaps = np.cumsum([0, *(len(w) + 1 for w in found)])
        ids = self.ids[data]
        ids[gaps] = GAP
        before, after = np.arange(-1, len(ids) - 1), np.arange(1, len(ids) + 1)
        due = np.append(self.rank(ids[:-1], ids[1:]), NEVER)  # the rank of the pair that starts at each position
        order = np.argsort(due, kind="stable")
        order = order[: np.searchsorted(due[order], NEVER)]
        ranks, first = np.unique(due[order], return_index=True)
        places = {rank: [part] for rank, part in zip(ranks.tolist(), np.split(order, first[1:]), strict=True)} if len(order) else {}
        later: dict[int, list[int]] = {}  # the positions that merges add to the index
        queue = list(places)
        heapify(queue)
        while queue:
            now = heappop(queue)
            at = np.concatenate([*places.pop(now, ()), np.array(later.pop(now, ()), np.int64)])
            at = np.unique(at[due[at] == now])  # the others lost a token to an earlier merge
            if not len(at):
                continue
            taken = after[at]
            if (taken[:-1] == at[1:]).any():  # a token repeated three times or more: merge from the left
                free, chosen = -1, []
                for i, j in zip(at.tolist(), taken.tolist(), strict=True):
                    if i != free:
                        chosen.append(i)
                        free = j
                at = np.array(chosen)
                taken = after[at]
            ids[at], ids[taken], due[taken] = now, -1, NEVER
            following = after[taken]
            after[at], before[following] = following, at
            changed = np.concatenate([at, before[at]])
            due[changed] = new = self.rank(ids[changed], ids[after[changed]])
            mergeable = new != NEVER
            for i, rank in zip(changed[mergeable].tolist(), new[mergeable].tolist(), strict=True):
                if rank in later:
                    later[rank].append(i)
                else:
                    later[rank] = [i]
                    if rank not in places:
                        heappush(queue, rank)
        flat = ids[ids >= 0]
        cuts = 4 * np.flatnonzero(flat == GAP)
        flat = flat.astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip((cuts[:-1] + 4).tolist(), cuts[1:].tolist(), strict=True)]

    def learn(self, new: list[str]) -> None:
        split = [SPLIT.findall(w) for w in new]
        found = list({part for parts in split for part in parts})
        encoded = dict(zip(found, self.replay([part.encode() for part in found]), strict=True))
        for word, parts in zip(new, split, strict=True):
            self.known[word] = b"".join(map(encoded.__getitem__, parts))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, after the words that are new in any of them have been replayed together."""
        return encode_words(texts, self.known, self.learn)


def encode_words(texts: list[str], known: dict[str, bytes], learn: Callable[[list[str]], None]) -> Iterator[bytes]:
    """The ids of each text, put together from its words; ``learn`` adds the ids of new words to ``known``."""
    if len(known) > REMEMBERED:
        known.clear()
    new: set[str] = set()
    for text in texts:
        new.update(w for w in CHUNKS.findall(text) if w not in known)
    new = list(new)
    for at in range(0, len(new), REPLAYED):
        learn(new[at : at + REPLAYED])
    return (b"".join(map(known.__getitem__, CHUNKS.findall(text))) for text in texts)


def parsed_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(1)
def _replay(ranks: bytes) -> MergeReplay:
    return MergeReplay(parsed_ranks(ranks))


def small_parts(batches: Iterator[pa.RecordBatch], column: str, piece: int = PIECE) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``piece`` bytes of ``column``, with one row at least."""
    for batch in batches:
        sizes = np.cumsum([0 if v is None else v for v in pc.binary_length(batch.column(column)).to_pylist()])
        at = 0
        while at < len(sizes):
            last = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + piece, "right")))
            yield batch.slice(at, last - at)
            at = last


def encoded(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``token_ids``: the ids of the whole text as little-endian 32-bit integers.

    No special tokens are added or recognised.  A null or empty text has no ids.
    The vocabulary is read once, on the session's side, and sent to the tasks.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = _replay(ranks)
        for part in small_parts(batches, text_col):
            ids = replay.encode([t or "" for t in part.column(text_col).to_pylist()])
            yield part.append_column("token_ids", pa.array(list(ids), pa.binary()))

    return docs.mapInArrow(encode, docs.drop("token_ids").withColumn("token_ids", F.lit(b"")).schema)


def decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that ``token_ids`` stand for, in place of ``token_ids``."""
    with open(ranks_path, "rb") as f:
        ranks = f.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in parsed_ranks(ranks).items()}
        for part in small_parts(batches, "token_ids"):
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist())) for ids in part.column("token_ids")]
            yield part.drop_columns(["token_ids"]).append_column("decoded", pa.array(texts, pa.binary()))

    return tokens.mapInArrow(decode, tokens.drop("token_ids", "decoded").withColumn("decoded", F.lit(b"")).schema)
