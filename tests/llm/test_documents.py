"""Operators on documents against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from larder.llm import decontamination, language, packing, private_data, quality, token_counts, word_tokens
from larder.llm.jobs import QUALITY_THRESHOLD, WORD_THRESHOLD
from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.word_tokens import WordTokenizer

VOCABULARY = os.environ["TOKENIZER_DIR"]
#: The columns after ``text`` have names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, kept string, found int, spans string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts], SCHEMA)


def odd_texts(seed=3, count=60):
    """Made-up texts of words, marks, white space of all kinds and special tokens."""
    rng = random.Random(seed)
    parts = ["the", "Thing", "it's", "É", "ÉTÉ", "naïve", "é", "Σας", "İ", "中文字", "😀", "12345", "<|endoftext|>", "***",
             " ", "\n", "\n\n", "  ", "\t", " ", " ", " ", "\x1f", "a" * 40, "µ²", "don't", "x\\"]
    return [None, "", " ", *("".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 80))) for _ in range(count))]


def test_word_ids_are_those_of_the_whole_tokenizer():
    tokenizer = WordTokenizer(f"{VOCABULARY}/word_bpe_49k.json")
    texts = odd_texts()
    ids, ends = tokenizer.encode(pa.array(texts))
    for text, start, end in zip(texts, [0, *ends], ends):
        assert ids[start:end].tolist() == tokenizer.whole.encode(text or "", add_special_tokens=False).ids


def test_word_ids_stay_right_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(word_tokens, "WORDS_KEPT", 20)
    monkeypatch.setattr(word_tokens, "BYTES_AT_ONCE", 200)
    tokenizer = WordTokenizer(f"{VOCABULARY}/word_bpe_49k.json")
    texts = [*odd_texts(), *(f"the {n} things{n}" for n in range(500))]
    ids, ends = tokenizer.encode(pa.array(texts))
    for text, start, end in zip(texts, [0, *ends], ends):
        assert ids[start:end].tolist() == tokenizer.whole.encode(text or "", add_special_tokens=False).ids
    assert "the" in tokenizer.places and len(tokenizer.places) < 200


def test_encoding_takes_little_more_memory_than_the_ids():
    tokenizer = WordTokenizer(f"{VOCABULARY}/word_bpe_49k.json")
    texts = pa.array(["to be or not to be " * 500] * 3000)
    tracemalloc.start()
    try:
        ids, _ = tokenizer.encode(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(ids) == 9_000_000 and peak < 4 * ids.nbytes


@pytest.mark.parametrize("chunk, overlap", [(1 << 18, 1 << 10), (40, 4), (200, 16)])
def test_token_counts_are_those_of_the_library(chunk, overlap):
    path = f"{VOCABULARY}/byte_bpe_50k.json"
    ours, library = token_counts.ByteTokenizer(path), Tokenizer.from_file(path)
    for text in odd_texts(seed=5):
        assert ours.count((text or "").encode(), chunk, overlap) == len(library.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("count", [0, 1, 7, 3000])
def test_packing_places_every_token_once(count):
    lengths = np.random.default_rng(count).lognormal(6, 1.3, count).astype(int) + 1
    placed = packing.pack_lengths(lengths)
    assert (np.bincount(placed.document, placed.length, count) == lengths).all()
    order = np.lexsort((placed.offset, placed.sequence))
    filled = Counter()
    for i in order:
        assert placed.offset[i] == filled[placed.sequence[i]]
        filled[placed.sequence[i]] += placed.length[i]
    padded = sum(4096 - n for n in filled.values() if n & (n - 1))
    assert all(0 < n <= 4096 for n in filled.values()) and padded <= 0.02 * max(lengths.sum(), 1)


def test_packed_documents_read_back(spark):
    texts = odd_texts()
    path = f"{VOCABULARY}/word_bpe_49k.json"
    pieces = packing.pack_documents(documents(spark, enumerate(texts)), path, end_id=2, window=64).collect()
    found: dict[int, list[int]] = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(found.setdefault(piece.doc_id, []))
        found[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    library = Tokenizer.from_file(path)
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    assert packing.pack_documents(documents(spark, []), path, end_id=2).collect() == []


def test_line_dedup_keeps_first_holders(spark):
    rng = random.Random(1)
    lines = ["short", "", "  ", "A line of text", " a LINE of text\t", "ÉÉÉÉÉÉÉÉÉÉ", "éééééééééé", *(f"line number {i}" for i in range(12))]
    texts = [(rng.randrange(10**6), rng.choice([None, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))])) for _ in range(80)]
    key = lambda line: "".join(c.lower() if c in string.ascii_uppercase else c for c in line.strip(" \t\n\v\f\r"))
    holders: dict[str, int] = {}
    for i, text in sorted(texts, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), i)
    for batches in (1, 5):
        got = drop_repeated_lines(documents(spark, texts), batches=batches).collect()
        assert len(got) == len(texts)
        for row in got:
            given = (row.doc.text or "").split("\n")
            kept = [x for x in given if len(key(x)) < 10 or holders[key(x)] == row.doc.doc_id]
            assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(given), len(given) - len(kept))
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_quality_keeps_prose_and_drops_junk(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["ta", "re", "in", "so", "mel", "on"]) for _ in range(rng.randint(1, 3)))
    prose = [" ".join(word() for _ in range(80)) for _ in range(60)]
    junk = [" ".join(word() + rng.choice(["###", "$$$", "%%%"]) for _ in range(80)) for _ in range(20)]
    repeated = "one two three four five six seven eight " * 9
    texts = [*prose, *junk, repeated, None, "too short"]
    docs = documents(spark, enumerate(texts))
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id bigint")
    got = {r.doc.doc_id: r for r in quality.judge(docs, trusted, -0.3, -0.03).collect()}
    assert [i for i in got if got[i].kept] and all(got[i].kept == (i < 60) for i in got)
    assert got[80].n_repeat_words == 72 and got[81].n_words == 0 and got[80].base_failed and got[81].base_failed
    assert quality.judge(documents(spark, []), trusted, -0.3, -0.03).collect() == []


def test_quality_drops_prose_with_a_few_insults(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices(["ta", "re", "in", "so", "mel", "on"], k=3)) for _ in range(150)]
    texts = [rng.choices(vocabulary, k=200) for _ in range(400)]
    # Made-up toxic texts: every fifth has insults as 2 % of its words.
    for words in texts[::5]:
        for at in rng.sample(range(200), 4):
            words[at] = rng.choice(["Idiot,", "clown", "stupid."])
    trusted = spark.createDataFrame([(i,) for i in range(400) if i % 5 in (1, 2)], "doc_id bigint")
    judged = quality.judge(documents(spark, enumerate(map(" ".join, texts))), trusted, QUALITY_THRESHOLD, WORD_THRESHOLD)
    assert {r.doc.doc_id for r in judged.where("not kept").collect()} == set(range(0, 400, 5))


def test_language_of_held_out_texts(spark, tables_medium):
    docs = spark.read.parquet(f"{tables_medium}/documents.parquet")
    prototypes = language.learn_prototypes(docs.where(~language.held_out()))
    rows = language.identify_language(docs.where(language.held_out()), prototypes).collect()
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.98
    odd = language.identify_language(documents(spark, [(1, None), (2, ""), (3, "12 !?")]), prototypes).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(string.ascii_lowercase) for _ in range(6))
    items = [(i, " ".join(word() for _ in range(12 + 3 * i))) for i in range(15)] + [(90, None), (91, "a b")]
    texts, planted = [(0, None), (1, "")], set()
    for i in range(2, 40):
        words = [word() for _ in range(rng.randint(50, 3000))]
        if i % 2:
            item, text = items[rng.randrange(15)]
            at = rng.choice([0, len(words) // 2, len(words)])
            words[at:at] = text.upper().split()
            planted.add((i, item))
        texts.append((i, ", ".join(words)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(spark, texts)
    found = decontamination.find_benchmark_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(40)) - {d for d, _ in planted}


def test_private_data_matches_plain_patterns(spark):
    rng = random.Random(6)
    # Invented addresses and numbers, some of them malformed.
    parts = ["a.b@c-d.e.f", "x@y", "@", "me+1@mail.example.org_z@q.r", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.02.3.4",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "+1 (017) 555-7713", "+12", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
             "é", "word", " ", " ", "\n", "7"]
    texts = [None, "", *("".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(30)) for _ in range(60))]
    digits = lambda value: re.sub("[^0-9]", "", value)

    def luhn(value):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(value))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    ]
    for row in private_data.find_private_data(documents(spark, enumerate(texts)), private_data.Redactor()).collect():
        text = texts[row.doc_id] or ""
        wanted = [(k, m.start(), m.end()) for k, (p, valid) in enumerate(rules) for m in re.finditer(p, text) if valid(m[0])]
        assert [tuple(s) for s in row.strict] == wanted == [tuple(s) for s in row.spans], hashlib.md5(text.encode()).hexdigest()
