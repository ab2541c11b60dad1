"""Groups of products recorded twice, against comparing every pair."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, count

import pytest

from larder.operators.duplicates import duplicate_groups
from larder.plans import names
from larder.plans.common import prepared_products, written
from tests.conftest import data_root
from tests.test_names import raw_names
from tests.test_plans import physical

FEATURES = ("energy_100g", "fat_100g", "sugars_100g")


def by_all_pairs(rows, tolerance):
    """``id, group_id, group_size`` of ``(id, name, values)`` rows."""
    root = {r[0]: r[0] for r in rows}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    named = defaultdict(list)
    for r in rows:
        if r[1] and None not in r[2]:
            named[r[1]].append(r)
    for group in named.values():
        for a, b in combinations(group, 2):
            if all(max(x, y) - min(x, y) <= tolerance * max(x, y) for x, y in zip(a[2], b[2])):
                low, high = sorted((top(a[0]), top(b[0])))
                root[high] = low
    sizes = Counter(top(x) for x in root)
    return sorted((x, top(x), sizes[top(x)]) for x in root if sizes[top(x)] > 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_match_all_pairs(spark, scale):
    root = f"{data_root()}/{scale}"
    name = raw_names(spark, root)
    rows = [(r["id"], name[r["id"]], tuple(r[f] for f in FEATURES)) for r in prepared_products(spark, root).collect()]
    for tolerance in (0.05, 0.5):
        got = sorted(map(tuple, names.group_duplicate_products(spark, root, tolerance).collect()))
        assert got == by_all_pairs(rows, tolerance)


def test_many_products_of_one_name(spark, scratch_dir):
    # Products made up for the test: one crowded name, zeros, values at the very edge, and missing ones.
    draw = random.Random(7)
    rows = [(i, "milk", tuple(round(draw.uniform(50, 100), 1) for _ in FEATURES)) for i in range(900)]
    rows += [(1000 + i, "salt", (0.0, 0.0, draw.choice([0.0, 1.0, 0.95, 0.9]))) for i in range(8)]
    rows += [(2000, "edge", (100.0, 100.0, 1.0)), (2001, "edge", (95.0, 95.0, 0.95)), (2002, "edge", (90.24, 95.0, 0.95))]
    rows += [(3000, None, (1.0, 1.0, 1.0)), (3001, None, (1.0, 1.0, 1.0)), (3002, "", (1.0, 1.0, 1.0)), (3003, "", (1.0, 1.0, 1.0))]
    rows += [(4000, "gap", (None, 1.0, 1.0)), (4001, "gap", (None, 1.0, 1.0))]
    frame = spark.createDataFrame([(i, n, *v) for i, n, v in rows], "id bigint, plain string, e double, f double, s double")
    for tolerance in (0.05, 0.08):
        steps = count()
        got = duplicate_groups(frame, ("e", "f", "s"), tolerance,
                               lambda df: written(df, f"{scratch_dir}/{tolerance}-{next(steps)}"))
        assert sorted(map(tuple, got.collect())) == by_all_pairs(rows, tolerance)
    with pytest.raises(ValueError):
        duplicate_groups(frame, ("e", "f", "s"), 1.0, None)


def test_no_table_is_sent_whole_to_every_task(spark, scratch_dir):
    # Products made up for the test. Tables this small would otherwise all be broadcast.
    rows = [(i, f"bread {i % 40}", 100.0 + i % 9, 3.0, 1.0) for i in range(200)]
    frame = spark.createDataFrame(rows, "id bigint, plain string, e double, f double, s double")
    plans, steps = [], count()

    def store(df):
        plans.append(physical(df))
        return written(df, f"{scratch_dir}/{next(steps)}")

    plans.append(physical(duplicate_groups(frame, ("e", "f", "s"), 0.05, store)))
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
