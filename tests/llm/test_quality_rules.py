"""The counts and scores of the quality rules against plain Python, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from larder.llm import quality
from larder.llm.jobs import QUALITY_THRESHOLD, WORD_THRESHOLD

SCHEMA = "doc_id bigint, text string, kept string, score int"


def counted(text: str) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_are_those_of_brute_force(spark):
    rng = random.Random(12)
    parts = ["a", "b", "É", "中文", "#1", "<b>", "50%", " ", " x", "one two three four five six seven eight nine"]
    texts = [None, "", " \n\t ", *("".join(rng.choice(parts) + rng.choice(" \n\t\v\r") for _ in range(rng.randint(1, 60))) for _ in range(80))]
    texts += [texts[5], "long " * 300_000, " ".join(map(str, range(200_000)))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    trusted = spark.createDataFrame([(5,), (6,), (None,)], "doc_id bigint")
    rows = quality.judge(docs, trusted, QUALITY_THRESHOLD, WORD_THRESHOLD).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = counted(texts[row.doc.doc_id] or "")
        assert tuple(row[m] for m in quality.MEASURES) == expected
        assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (row.base_failed and row.kept)


def test_without_trusted_texts_the_counts_decide(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i * j}" for j in range(1, 40)), "x", 1) for i in range(1, 5)], SCHEMA)
    rows = quality.judge(docs, spark.createDataFrame([], "doc_id bigint"), QUALITY_THRESHOLD, WORD_THRESHOLD).collect()
    assert [(r.kept, r.score, r.word_score) for r in rows] == [(True, None, None)] * 4


def test_scores_are_means_of_log_ratios():
    rng = np.random.default_rng(3)
    ratios = rng.normal(size=quality.BEGINNINGS.stop)
    ratios[quality.WORDS][::2] = 0
    text = b"Some words, and someotherwords: and Some more beginnings (beginning)."
    plain = [w.strip(b",:().") for w in text.lower().split()]
    expected = 0.0
    for word in plain:
        ratio = ratios[quality.WORDS][quality.word_buckets([word])[0]]
        if not ratio and len(word) > quality.BEGINNING:
            ratio = ratios[quality.BEGINNINGS][quality.word_buckets([word[: quality.BEGINNING]])[0]]
        expected += ratio
    assert np.isclose(quality.scores(text, ratios)[1], expected / (len(plain) + quality.NEUTRAL_WORDS))


def test_insults_with_many_endings_are_found(spark):
    rng = random.Random(9)
    syllables = ["ta", "re", "in", "so", "mel", "on", "ki", "du"]
    vocabulary = ["".join(rng.choices(syllables, k=3)) for _ in range(150)]
    texts = [rng.choices(vocabulary, k=200) for _ in range(400)]
    # Made-up toxic texts: every fifth has words of one invented root, hardly any of them twice.
    for words in texts[::5]:
        for at in rng.sample(range(200), 6):
            words[at] = "grobian" + "".join(rng.choices(syllables, k=3))
    docs = spark.createDataFrame([(i, " ".join(t), "x", 1) for i, t in enumerate(texts)], SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in range(400) if i % 5 in (1, 2)], "doc_id bigint")
    judged = quality.judge(docs, trusted, QUALITY_THRESHOLD, WORD_THRESHOLD)
    assert {r.doc.doc_id for r in judged.where("not kept").collect()} == set(range(0, 400, 5))
