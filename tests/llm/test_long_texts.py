"""Texts of several MB, many long items, and odd tables, all made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time
import tracemalloc

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm import decontamination, language, private_data
from larder.llm.chat import conversation_digests, escape, format_conversations, unescape
from larder.llm.token_counts import ByteTokenizer, count_tokens

BYTES = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_language_of_a_text_with_very_many_trigrams():
    rng = np.random.default_rng(1)
    text = "".join(map(chr, rng.integers(0x4E00, 0x9FFF, 100_000)))
    assert peak_mb(lambda: list(language.text_vectors([text]))) < 200


def test_tokens_of_a_long_text_without_white_space():
    rng = random.Random(2)
    text = "".join(rng.choice(["中文", "字", "，", "。", "abc", "12", "'s", "<|endoftext|>", "é"]) for _ in range(400_000))
    ours, whole = ByteTokenizer(BYTES), Tokenizer.from_file(BYTES)
    begin = time.time()
    direct = len(ours._encode(text))
    took = time.time() - begin
    begin = time.time()
    assert ours.count(text.encode()) == direct
    assert time.time() - begin < 3 * took + 1
    for size in (50, 300):
        part = text[:5000]
        assert ours.count(part.encode(), size, 8) == len(whole.encode(part, add_special_tokens=False).ids)


def test_token_counts_of_an_odd_table(spark):
    texts = [None, "", "one two", "one two", "é <|endoftext|>"]
    rows = [(i % 4, t, 7) for i, t in enumerate(texts)] + [(None, "x", 7)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    whole = Tokenizer.from_file(BYTES)
    expected = [(i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert sorted(map(tuple, count_tokens(table, BYTES).collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(table.limit(0), BYTES).count() == 0


def test_long_runs_of_backslashes_are_escaped_in_time(spark):
    texts = ["\\" * 300_000, "\\" * 300_000 + "<turn:", "a\\\\</turn>\\<turn:<turn:"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    begin = time.time()
    rows = table.select("text", escape(F.col("text")), unescape(escape(F.col("text")))).collect()
    assert time.time() - begin < 20
    assert all(r[0] == r[2] for r in rows)
    assert [len(r[1]) - len(r[0]) for r in rows] == [0, 1, 3]


def test_digests_of_conversations(spark):
    talks = {1: [("user", "hi"), ("assistant", "<turn:x"), ("user", ""), ("assistant", "é")], 2: [("user", "alone")]}
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 0, "assistant", "lost"), (None, 0, "assistant", "lost"), (None, 1, "user", None)]
    examples = format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    sizes = {c: 0 for c in talks}
    for r in examples.where("conv_id is not null").collect():
        sizes[r.conv_id] += len(r.text)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    found = conversation_digests(examples).collect()
    assert sum(r.conv_id is None for r in found) == 3
    for r in found:
        if r.conv_id in talks:
            turns = talks[r.conv_id]
            replies = "".join(t for role, t in turns if role == "assistant")
            assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{t}\n" for a, t in turns)))
            assert (r.loss_chars, r.loss_sha256, r.formatted_chars) == (len(replies), digest(replies), sizes[r.conv_id])


def test_a_table_of_figures_takes_seconds(spark):
    card = "4111 1111 1111 1111"
    text = " ".join(str(12345 + i) for i in range(100_000)) + f"\n{card}\n" + "12.5 " * 20_000
    begin = time.time()
    rows = private_data.find_private_data(spark.createDataFrame([(1, text), (1, text)], "doc_id bigint, text string"), private_data.Redactor())
    start = text.index(card)
    assert [[tuple(s) for s in r.spans] for r in rows.collect()] in ([[]] * 2, [[(private_data.CARD, start, start + 19)]] * 2)
    assert time.time() - begin < 60
    assert private_data.find_private_data(spark.createDataFrame([], "doc_id bigint, text string"), private_data.Redactor()).count() == 0


def test_many_long_items_are_searched_for_in_bounded_passes():
    rng = np.random.default_rng(4)
    per_item = decontamination.STRIDE * 4
    count = decontamination.FINGERPRINTS_PER_PASS // per_item
    items = [decontamination.Item(i, rng.integers(0, 1 << 63, 1000, np.uint64)) for i in range(count)]
    assert peak_mb(lambda: decontamination.group_items(items, 15)) < 400


def test_short_items_and_odd_tables(spark):
    """Items of under five words are found where they are the whole document; edited passages from 0.8 on."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(20, 60)))) for i in range(60)]
    short = [(100, "Yes, indeed."), (101, "42"), (102, None), (103, "")]
    texts, expected = ["yes indeed", "so yes indeed it is", "42", None, "", "42"], {(0, 100), (2, 101), (5, 101)}
    for number, (item_id, text) in enumerate(items, len(texts)):
        passage = text.split()
        if len(passage) > 50:
            passage[-1] = "edited"
        texts.append(" ".join([*rng.choices(words, k=200), *passage, *rng.choices(words, k=50)]))
        expected.add((number, item_id))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items + short, "item_id bigint, text string")
    found = decontamination.find_benchmark_items(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts) - len({d for d, _ in expected})
    assert decontamination.find_benchmark_items(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0
