"""Piece encoding and token alignment on texts made up for these tests, against public encoders and brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemart.llm import alignment, pieces, runs

TEXTS = {
    1: "The quick brown fox doesn't jump over\nthe lazy dog.",
    2: None,
    3: "",
    4: " ",
    5: "naïve ça 中文 😀  two   spaces\r\n\r\n<|endoftext|> </s> <unk>\t end",
    6: "a block ▁ mark",
    7: "antidisestablishmentarianism" * 30,
    8: "The quick brown fox doesn't jump over\nthe lazy dog.",
    9: "\n\nStart {\r\n};\x00 x　y  \n",
    10: " " * 70 + "x" + "\n" * 5,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "mine") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_a string").repartition(3)


@pytest.fixture(scope="module")
def sentence_pieces():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=runs.vocabulary(runs.PIECES_MODEL))


def test_pieces_agree_with_the_public_encoder(docs, sentence_pieces):
    path = runs.vocabulary(runs.PIECES_MODEL)
    tokens = pieces.encoded(docs, path)
    found = {r.doc_id: r for r in tokens.collect()}
    texts = {r.doc_id: r.decoded for r in pieces.decoded(tokens, path).collect()}
    for i, text in TEXTS.items():
        expected = sentence_pieces.encode(text or "", add_eos=True)
        assert list(found[i].token_ids) == expected and found[i].n_a == "mine"
        assert texts[i] == sentence_pieces.decode(expected)


def test_pieces_of_random_texts(sentence_pieces):
    with open(runs.vocabulary(runs.PIECES_MODEL), "rb") as f:
        own = pieces.encoder(f.read())
    rng = random.Random(4)
    alphabets = ["abcdefghij klmnop", "aaab ", "0123 456", "éàüß ñ中文", "-=_*/{}();\r\n \t.", "😀 x▁\x00　"]
    for _ in range(4000):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(1, 40)))
        assert np.frombuffer(own.encode(text), "<i4").tolist() == sentence_pieces.encode(text), repr(text)


def test_broken_bytes_decode_to_marks(spark, sentence_pieces):
    ids = [[sentence_pieces.piece_to_id(f"<0x{b:02X}>") for b in data] for data in (b"\xe4\xb8", b"\xff\xe4\xb8\xadA", b"")]
    df = spark.createDataFrame(list(enumerate(ids)), "doc_id long, token_ids array<int>")
    found = {r.doc_id: r.decoded for r in pieces.decoded(df, runs.vocabulary(runs.PIECES_MODEL)).collect()}
    assert found == {i: sentence_pieces.decode(x) for i, x in enumerate(ids)}


def lined_up(text, tokenizer, sentence_pieces):
    """Groups and links of one text, token by token; nothing if the tokens don't give the text back."""
    if not text:
        return [], []
    whole = (" " + text).encode()
    found = tokenizer.encode(" " + text, add_special_tokens=False)
    total, sides = 0, [[], []]
    for i, token in zip(found.ids, found.tokens, strict=True):  # a byte-level token's name has a character for each byte
        total += len(token)
        sides[0].append((i, total))
    joined = b""
    for i in sentence_pieces.encode(text):
        piece = sentence_pieces.id_to_piece(i)
        joined += bytes([int(piece[3:5], 16)]) if sentence_pieces.is_byte(i) else piece.replace("▁", " ").encode()
        sides[1].append((i, len(joined)))
    if joined != whole:
        return [], []
    groups, links, start = [], [], 0
    for cut in sorted({e for _, e in sides[0]} & {e for _, e in sides[1]}):
        groups.append("|".join(",".join(str(i) for i, e in side if start < e <= cut) for side in sides))
        links += [(i, j) for i, e in sides[0] if e == cut for j, f in sides[1] if f == cut]
        start = cut
    return groups, links


def test_alignment_equals_brute_force(docs, sentence_pieces):
    from tokenizers import Tokenizer

    paths = runs.vocabulary(runs.BYTE_LEVEL_TOKENIZER), runs.vocabulary(runs.PIECES_MODEL)
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    expected = {i: lined_up(t, tokenizer, sentence_pieces) for i, t in TEXTS.items()}
    counts = Counter(pair for _, links in expected.values() for pair in links)
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    found = {r.doc_id: r for r in alignment.aligned(docs, *paths).collect()}
    for i, (groups, links) in expected.items():
        r = found[i]
        assert r.groups == ";".join(groups), i
        assert (r.n_groups, r.n_links, r.count_sum) == (len(groups), len(links), sum(counts[p] for p in links))
        assert r.n_best == sum(counts[p] == highest[p[1]] for p in links)
        assert (r.n_a, r.n_b) == tuple(sum(len(g.split("|")[side].split(",")) for g in groups) for side in (0, 1))
    assert found[6].n_a == 0 and found[1].n_a > 0


def test_places_are_dense_and_verified():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 20_000))
    places = alignment.PairPlaces(keys)
    assert sorted(places.find(keys).tolist()) == list(range(len(keys)))
    assert (places.find(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
    assert alignment.PairPlaces(keys[:0]).find(keys[:5]).tolist() == [-1] * 5


def test_alignment_of_an_empty_table(docs):
    paths = runs.vocabulary(runs.BYTE_LEVEL_TOKENIZER), runs.vocabulary(runs.PIECES_MODEL)
    assert alignment.aligned(docs.limit(0), *paths).count() == 0
    assert alignment.aligned(docs.where("text is null"), *paths).first().groups == ""
