"""Periodic runs, collocations and repeated spans against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.collocations import BLOCK, best_phrases, chunks_of, phrases_in
from larder.llm.periodic_runs import collapse_runs, find_runs
from larder.llm.repeated_spans import drop_repeated_spans

#: The columns after ``text`` have names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, spans int, phrase string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, 1, "x") for i, t, lang in rows], SCHEMA)


def plain_runs(words, least=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 3 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic_words(rng, size):
    words = [rng.choice("ab") for _ in range(rng.randint(0, 6))]
    while len(words) < size:
        part = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
        words += (part * rng.randint(1, 9))[: rng.randint(1, 90)]
    return words[:size]


def test_runs_are_those_of_brute_force():
    rng = random.Random(1)
    seen = 0
    for _ in range(400):
        words = periodic_words(rng, rng.randint(1, 200))
        expected = plain_runs(words)
        assert find_runs(np.unique(words, return_inverse=True)[1], 24) == expected
        seen += len(expected)
    assert seen > 300


def test_collapsed_texts_keep_one_period(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a " * 23, "a " * 24, "é b\tc " * 30, *(" ".join(periodic_words(rng, 150)) for _ in range(40))]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(5, texts[5], None), (None, texts[5], None)]
    got = collapse_runs(table(spark, rows)).collect()
    assert len(got) == len(rows)
    for (_, text, _), row in zip(sorted(rows, key=str), sorted(got, key=lambda r: str((r.doc_id, texts[r.doc_id or 5], None)))):
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row.strongest and tuple(row.strongest)) == best
    assert collapse_runs(table(spark, [])).count() == 0


def test_a_long_periodic_text_takes_seconds():
    """Words that are all equal, and words with a period of a third of the text."""
    assert find_runs(np.zeros(300_000, int), 24) == [(0, 300_000, 1)]
    part = np.random.default_rng(3).permutation(90_000)
    assert find_runs(np.tile(part, 4)[:300_000], 24) == [(0, 300_000, 90_000)]


def plain_phrases(rows, least, top):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update(
                (lang or "und", *words[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1)
            )
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = set()
    for (lang, *words), a in candidates.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (lang, *words[i : i + n])
                if 100 * a >= 80 * counts[part]:
                    covered.add(part)
    found = {}
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in covered:
            score, _, left, right = min(
                (2000000 * a // (counts[(lang, *words[:k])] + counts[(lang, *words[k:])]), k,
                 counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))
            )
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, p.decode(), -a, left, right, totals[lang], -s)
        for lang, phrases in found.items()
        for rank, (s, a, p, left, right) in enumerate(sorted(phrases)[:top], 1)
    }


def test_phrases_are_those_of_brute_force(spark):
    rng = random.Random(4)
    words = ["the", "The", "of", "É", "é", "Σ", "in", "a", "b", "new", "york", "city", "\x1f"]
    fixed = ["New York City", "in the of", "a b a b", "of É"]

    def text():
        parts = [rng.choice(words if rng.random() < 0.7 else fixed) + rng.choice([" ", " ", "\t", ", ", ".", "\n", "  "])
                 for _ in range(rng.randint(0, 300))]
        return "".join(parts)

    rows = [(i, text(), rng.choice(["en", "fr", None])) for i in range(60)] + [(1, None, "en"), (2, "", "de")]
    rows += rows[:9] * 3
    for least, top in ((30, 2000), (5, 7)):
        got = {tuple(r) for r in best_phrases(table(spark, rows), least=least, top=top).collect()}
        assert got == plain_phrases(rows, least, top)
    assert best_phrases(table(spark, [])).count() == 0


def test_chunks_own_every_word_once():
    """Also in a text longer than the blocks that are hashed at a time, beside short and empty ones."""
    rng = random.Random(4)
    texts = [[rng.choice("abcdefgh") for _ in range(size)] for size in (0, 1, 3, 4, 2 * BLOCK + 5, 0, 40)]
    which, chunks = chunks_of([" \t".join(words).upper().encode() for words in texts])
    owned = [[] for _ in texts]
    counts = Counter()
    for text, chunk in zip(which.tolist(), chunks.to_pylist()):
        owned[text] += chunk.decode().split(" ")[:-3]
    assert owned == texts
    phrases, sums = phrases_in(b"en", chunks, np.full(len(chunks), 2), 3, None)
    for words in texts:
        counts.update(zip(words, words[1:], words[2:]))
    assert dict(zip(phrases.to_pylist(), sums.tolist())) == {" ".join(p).encode(): 2 * n for p, n in counts.items()}


def test_rare_phrases_cost_less_than_one_look_at_each_word():
    """Where no shorter phrase is frequent, counting takes less time than numbering the words one by one."""
    rng = random.Random(5)
    chunks = [" ".join(f"word{rng.randrange(50_000)}" for _ in range(35)).encode() for _ in range(10_000)]
    column, weights, nothing = pa.array(chunks), np.ones(len(chunks), np.int64), np.zeros(1 << 24, np.uint8)

    def number_words():
        numbers = {}
        return [numbers.setdefault(word, len(numbers)) for word in b" ".join(chunks).split(b" ")]

    def seconds(job):
        spent = []
        for _ in range(5):
            start = time.process_time()
            job()
            spent.append(time.process_time() - start)
        return min(spent)

    assert seconds(lambda: phrases_in(b"en", column, weights, 4, nothing)) < seconds(number_words)


def plain_removal(rows, window):
    last = 1 << 63
    first = {}
    split = [(last if i is None else i, WORD.findall(t or "")) for i, t, _ in rows]
    for owner, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, (owner, i)), (owner, i))
    out = []
    for owner, words in split:
        gone = {
            j for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < (owner, i)
            for j in range(i, i + window)
        }
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize("window", [20, 12, 5])
def test_words_of_repeated_windows_go(spark, window):
    rng = random.Random(window)
    passages = [[f"p{i}w{j}" for j in range(rng.randint(window - 2, 3 * window))] for i in range(12)]
    texts = [None, "", " \n", "a " * 21, "a " * 20, "b c " * 40, "a " * 90]
    for _ in range(90):
        words = []
        for _ in range(rng.randint(1, 6)):
            passage = rng.choice(passages)
            begin = rng.randrange(len(passage)) if rng.random() < 0.4 else 0
            words += passage[begin:] if rng.random() < 0.7 else [f"u{rng.random()}" for _ in range(rng.randint(1, 40))]
            if rng.random() < 0.2:
                words += [rng.choice("xy") for _ in range(30)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    rows = [(i - 3, t, None) for i, t in enumerate(texts)]
    rows += [(200, texts[20], None), (11, texts[14], None), (12, texts[15], None), (None, texts[9], None), (None, texts[30], None)]
    rng.shuffle(rows)
    got = [(r.n_words, r.n_removed, r.text) for r in drop_repeated_spans(table(spark, rows), window=window).collect()]
    assert sorted(got) == sorted(plain_removal(rows, window))
    assert drop_repeated_spans(table(spark, []), window=window).count() == 0
