"""Fingerprints and groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from larder.llm.simhash import drop_near_duplicates, near_duplicates, near_pairs

SCHEMA = "doc_id bigint, text string, fingerprint string, root int"


def plain_fingerprint(text: str | None, width: int = 4) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], distance: int) -> list[int]:
    """Index of the first member of each value's group."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "Éa", "A b"]
    texts = [None, "", " \n\t", "one", "ONE", "Two words", " "]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(60, 400))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 8])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    rows = [(i + 3, t, "clash", 1) for i, t in enumerate(texts)] + [(3, "one", "clash", 1)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    values = [plain_fingerprint(r[1]) for r in rows]
    groups = plain_groups(values, 4)
    least = {g: min(rows[i][0] for i in range(len(rows)) if groups[i] == g) for g in set(groups)}
    expected = sorted((r[0], v, least[g]) for r, v, g in zip(rows, values, groups))
    assert sorted((r[0], r[1] % (1 << 64), r[2]) for r in got) == expected
    assert len(set(groups)) < len(set(values))


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
@pytest.mark.parametrize("block_rows", [8, 10_000])
def test_links_connect_all_near_values(spark, distance, block_rows):
    rng = random.Random(distance)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            near = centre
            for _ in range(rng.randint(0, 6)):
                near ^= 1 << rng.randrange(64)
            values.add(near)
    values = sorted(values)
    table = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint bigint")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in near_pairs(table, distance, block_rows).collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in links)
    place = {v: i for i, v in enumerate(values)}
    root = list(range(len(values)))
    for _ in range(len(values)):
        before = list(root)
        for a, b in links:
            root[place[a]] = root[place[b]] = min(root[place[a]], root[place[b]])
        if root == before:
            break
    assert root == plain_groups(values, distance)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(5, text, "x", 1), (2, text, "y", 2), (2, text, "y", 2), (None, text, "z", 3),
            (7, None, "n", 4), (8, "", "n", 5), (9, "another text entirely", None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in kept) == [(2, text, "y", 2), (7, None, "n", 4), (9, "another text entirely", None, None)]


def test_empty_table_and_rows_without_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    unnamed = spark.createDataFrame([(None, "a b", None, None), (None, "a b", None, None)], SCHEMA)
    assert [r.component_id for r in near_duplicates(unnamed).collect()] == [None, None]
    assert len(drop_near_duplicates(unnamed).collect()) == 1
