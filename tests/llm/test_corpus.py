"""Corpus operators on small rows made up for these tests, against brute force and round trips."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemart.llm import bpe, exact_dedup, html_text, line_dedup, mixing, near_dedup, quality, runs, token_files, toxicity, warc

WORDS = "the of and to in a is that it for was on are as with river stone cloud maple lantern orbit velvet copper meadow".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, _size int"


def prose(seed, n):
    """Made-up text of n words."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 400)
    return {
        1: long,
        2: long.replace(" ", "\n", 3),  # equal but for white space
        3: long + " one more word",
        4: None,
        5: "",
        6: " \t\n",
        7: "short",
        8: "SHORT",
        9: "naïve ça 中文 😀  two  spaces\r\n<|endoftext|>",
        10: prose(2, 9000),
        11: "x " * 200,
        12: "\n".join([prose(3, 60), prose(4, 20), prose(5, 40)]),
        13: "\n".join(["own first line", prose(3, 60), prose(4, 20), "own last line"]),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with null columns, and extra columns named like those that operators add."""
    rows = [(i, t, "en" if i % 3 else None, "ab"[i % 2] if i % 4 else None, None, "mine", -1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def even(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_groups(docs, texts):
    found = by_id(exact_dedup.exact_duplicates(docs, fan_in=2))
    for i, text in texts.items():
        same = [j for j, t in texts.items() if even(t) == even(text)]
        assert found[i][1:4] == (min(same), len(same), i == min(same))
        assert found[i].text_sha256 == hashlib.sha256(even(text).encode()).hexdigest()


def test_exact_dedup_keeps_one_of_repeated_rows(docs):
    left = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 6, 7, 8, 9, 10, 11, 12, 13]


def repeated(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_quality_counts(docs, texts):
    found = by_id(quality.quality_report(docs.where("doc_id <> 10")))
    for i, r in found.items():
        text = texts[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == repeated(words)
        assert r.base_failed == (len(words) < 10 or 100 * r.n_repeat_words > 20 * len(words))
    assert found[1].kept and not found[7].kept and not found[11].kept


def test_text_unlike_its_language_is_rejected(spark):
    rows = [(i, prose(i, 300), "en") for i in range(30)] + [(99, " ".join(f"zq{i}x%%%" for i in range(300)), "en")]
    found = by_id(quality.sound_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert sorted(found) == list(range(30))


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups(spark, width):
    rng, base = np.random.default_rng(8), [f"w{i}" for i in range(120)]
    texts = {0: " ".join(base), 1: None, 2: "", 3: "one", 4: "ONE", 5: "one two"}
    for i in range(10, 90):  # copies with a few words changed, from near to far
        words = list(base)
        for at in rng.choice(120, rng.integers(0, 14), replace=False):
            words[at] = f"v{rng.integers(40)}"
        texts[i] = " ".join(words)
    sets = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[j] < group[i]:
                    group[i], changed = group[j], True
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = by_id(near_dedup.near_duplicates(df, width))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_large_cloud_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    rng, base = np.random.default_rng(1), [f"w{i}" for i in range(120)]
    texts, places = [], {}
    for _ in range(900):
        words = list(base)
        for at in rng.choice(120, rng.integers(1, 10), replace=False):
            words[at] = f"v{rng.integers(5000)}"
        texts.append(" ".join(words))
    holds = np.zeros((900, 20_000), np.float32)
    for i, text in enumerate(texts):
        words = text.split()
        for pair in set(zip(words, words[1:], strict=False)):
            holds[i, places.setdefault(pair, len(places))] = 1
    shared, size = holds @ holds.T, holds.sum(axis=1)
    linked = 100 * shared >= 80 * (size[:, None] + size - shared)
    group = np.arange(900)
    while (group != (least := np.where(linked, group, 900).min(axis=1))).any():
        group = least

    compared, similar = [], near_dedup.similar
    monkeypatch.setattr(near_dedup, "similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2))
    assert [found[i].component_id for i in range(900)] == group.tolist()
    assert sum(compared) < 3 * 900 < linked.sum() / 10


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(["w"] * int(rng.integers(1, 40))), "abcd"[min(3, i % 7)], None) for i in range(2000)] + [(9999, None, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies string")
    first, again = (by_id(mixing.pareto_mix(df)) for _ in range(2))
    assert {i: r._copies for i, r in first.items()} == {i: r._copies for i, r in again.items()}
    sizes, taken, targets = {}, {}, {}
    for r in first.values():
        assert 0 <= r._copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r._size
        taken[r.source] = taken.get(r.source, 0) + r._copies * r._size
        targets[r.source] = r._target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for s in sizes:
        assert targets[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - targets[s]) <= 40
    assert mixing.mixed(df).count() == sum(r._copies for r in first.values())


def test_bpe_agrees_with_the_public_encoder(docs, texts):
    import tiktoken

    path = runs.vocabulary(runs.MULTILINGUAL_RANKS)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(path, "rb") as f:
        known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.parsed_ranks(f.read()), special_tokens={})
    tokens = bpe.encoded(docs, path)
    for i, r in by_id(tokens).items():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == known.encode_ordinary(texts[i] or "")
    assert {i: bytes(r.decoded).decode() for i, r in by_id(bpe.decoded(tokens, path)).items()} == {i: t or "" for i, t in texts.items()}


def test_token_files(docs, texts):
    from tokenizers import Tokenizer

    path = runs.vocabulary(runs.BYTE_LEVEL_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    frames = token_files.write_tokens(docs, path)
    found, start = by_id(token_files.with_crc32(token_files.read_tokens(frames))), 0
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[i][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert sorted(by_id(token_files.read_tokens(frames, (5, 9)))) == [5, 6, 7, 8, 9]


def test_damaged_frame_is_found(tmp_path):
    path = tmp_path / "frames"
    with open(path, "wb") as f:
        frames = token_files.FrameWriter(f)
        frames.add(b"some tokens" * 50)
        frames.close()
    data = bytearray(path.read_bytes())
    assert token_files.FrameReader(token_files.open_file(str(path))).frame(0) == b"some tokens" * 50
    data[-10] ^= 1  # in the checksum
    path.write_bytes(data)
    with pytest.raises(token_files.Corrupt):
        token_files.FrameReader(token_files.open_file(str(path))).frame(0)


def test_archives(spark):
    same, tricky = "<p>copy</p>" * 20, "\r\n\r\nWARC/1.1\r\n" * 300_000
    pages = {1: same, 2: same, 3: "<p>é</p>", 4: "<p>é</p>", 5: None, 6: "", 7: tricky, 8: same + " ", 9: tricky}
    df = spark.createDataFrame([(i, None if i == 3 else f"http://a/ü {i}\r\n", h) for i, h in pages.items()], "page_id long, url string, html string")
    archives = warc.write_archives(df)
    found = by_id(warc.records(archives), "page_id")
    for i, html in pages.items():
        data = (html or "").encode()
        first = min(j for j, h in pages.items() if h == html) if len(data) >= 100 else i
        assert found[i][1:] == (len(data), hashlib.sha256(data).hexdigest(), "response" if first == i else "revisit", None if first == i else first)
    parts = sorted((r.chunk, bytes(r.data)) for r in warc.read_chunks(archives).where("page_id = 7").collect())
    assert len(parts) == 5 and b"".join(d for _, d in parts).decode() == tricky


def test_main_text():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
    <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice"><p>We use cookies.</p></div>
    <article><header><h1>A title &amp; more</h1></header><p>First <b>bold</b>
    line&nbsp;here.<p>Second<br>one.<script>var x = "</p>";</script><aside>Read also</aside>
    <form><input> Sign up</form><p title="a > b">Third.</p></article><div id=comments><p>Nice!</p></div><footer>(c)</footer></body></html>"""
    assert html_text.main_text(page) == "A title & more\nFirst bold line here.\nSecond one.\nThird."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>Menu</nav>") == ""


def test_short_blocks_follow_their_neighbours():
    long = "This is one of the many long lines of the text that was to be read in the end."
    links = "<p><a href=a>Some</a> <a href=b>links</a></p>"
    assert html_text.main_text(f"<div>{links}<p>Beside links</p>{links}<p>{long}</p><p>Beside text</p></div>") == f"{long}\nBeside text"


def test_toxicity_on_unseen_documents(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):  # made-up insults mark the toxic documents
        toxic = i % 4 == 0
        text = prose(100 + i, 60) + (" " + " ".join(rng.choice(["grumblesnout", "wretchling", "mudbrain"], 3)) if toxic else "")
        rows.append((i, text, int(i % 5 == 0), int(toxic)))
    rows += [(1000, None, None, None), (1001, "", 0, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, low_quality int, toxic int")
    names = ("low_quality", "toxic")
    chain = toxicity.train(df, df.where("doc_id < 400").select("doc_id", *names), names)
    found = by_id(toxicity.classified(df, chain, names))
    assert [i for i in range(400, 600) if found[i].toxic] == list(range(400, 600, 4))
    assert not found[1000].toxic and not found[1001].toxic and len(found) == 602


def test_line_runs(docs, texts):
    found = by_id(line_dedup.without_repeated_lines(docs))
    assert found[13].text == "own first line\nown last line" and found[13].removed_lines == 2
    assert found[12].text == texts[12] and found[4].text is None and found[6].text == texts[6]
    assert found[1].text == texts[1] and found[3].text == texts[3] and found[1].kept == "mine"


def test_repeats_within_a_document_keep_the_first(spark):
    run = "\n".join(prose(50 + i, 9) for i in range(7))
    df = spark.createDataFrame([(1, f"{run}\nbetween\n{run}\nend"), (2, f"start\n{run}")], "doc_id long, text string")
    found = by_id(line_dedup.without_repeated_lines(df))
    assert found[1].text == f"{run}\nbetween\nend" and found[2].text == "start"


def test_pipeline_and_queries_on_odd_and_empty_tables(spark, odd_dir, small_dir, tmp_path):
    for name in ("documents", "labels", "pages"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (
        runs.bpe_round_trip,
        runs.exact_duplicate_groups,
        runs.quality_verdicts,
        runs.near_duplicate_groups,
        runs.toxic_documents,
        runs.source_mix,
        runs.stored_tokens,
        runs.documents_without_repeated_lines,
        runs.page_texts,
        runs.archived_pages,
    ):
        table = "pages" if query in (runs.page_texts, runs.archived_pages) else "documents"
        assert query(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/{table}.parquet").count(), query.__name__
        assert query(spark, str(tmp_path)).count() == 0, query.__name__
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert corpus_pipeline.run(spark, odd_dir).where(F.col("n_tokens") < 10).count() == 0
    assert os.path.isdir(small_dir)
