"""Long benchmark items inside documents, made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from larder.llm.decontamination import Item, group_items, search, shingles, similarity, word_hashes


def hashed(words):
    return shingles(word_hashes(pa.array([" ".join(words)]))[0])


def test_long_items_are_found_wherever_they_are_edited():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    items = [[word() for _ in range(rng.randint(900, 1000))] for _ in range(12)]
    texts = []
    for number, item in enumerate(items):
        edited = list(item)
        # Made-up edits, all in the first or in the last 250 words.
        for at in rng.sample(range(3, 250, 12), 18):
            edited[at if number % 2 else -at] = word()
        assert similarity(hashed(item), hashed(edited)) >= 0.8
        around = [word() for _ in range(rng.choice([0, 300]))]
        texts.append(" ".join([*around, *edited, *around]))
    groups = group_items([Item(i, hashed(item)) for i, item in enumerate(items)], max_distance=15)
    found = search(pa.array(texts), groups, 0.8)
    assert {(doc, groups[g].items[i].item_id) for doc, g, i in found} == {(i, i) for i in range(12)}
    assert np.min([alike for alike, _ in found.values()]) >= 0.8
