"""Jobs on product names, against brute force over the same tables and on small made-up ones."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from fractions import Fraction
from statistics import fmean, median

import pytest

from larder.functions.names import name_words, plain_name
from larder.operators.estimates import estimated
from larder.operators.names import clusters_by_name, telling_words, word_counts
from larder.operators.prepare import prepare_features
from larder.plans import names, scoring
from larder.plans.common import prepared_products, table, uploaded_lines
from larder.spec import NUTRIENTS, Feature, FeatureSpec
from tests.conftest import data_root

NAMED = "plain string, cluster int"


def plain(name):
    return None if name is None else " ".join(unicodedata.normalize("NFC", name.lower()).split())


def raw_names(spark, root):
    return {r["id"]: plain(r["name"]) for r in table(spark, root, "raw_products").select("id", "name").collect()}


def clusters(spark, root):
    return {r["id"]: r["cluster"] for r in scoring.score_features(spark, root).collect()}


def test_names_compare_without_case_space_and_accent_form(spark):
    # Names made up for the test.
    rows = [("  Crème  FRAÎCHE\t1,5 l ",), ("Crème fraîche 1,5 l",), ("",), (None,)]
    frame = spark.createDataFrame(rows, "name string").select(plain_name("name").alias("plain"))
    got = [tuple(r) for r in frame.select("plain", name_words(frame.plain)).collect()]
    same = ("crème fraîche 1,5 l", ["crème", "fraîche", "1", "5", "l"])
    assert got == [same, same, ("", []), (None, [])]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_telling_words_match_brute_force(spark, scale):
    root = f"{data_root()}/{scale}"
    raw, cluster = raw_names(spark, root), clusters(spark, root)
    size, seen = Counter(cluster.values()), Counter()
    for key, c in cluster.items():
        seen.update((c, w) for w in set(re.findall(r"[^\W_]+", raw[key] or "")))
    expected = []
    for c in size:
        others = len(cluster) - size[c]
        ranked = []
        for word in {w for own, w in seen if own == c}:
            share = Fraction(seen[c, word], size[c])
            rest = Fraction(sum(seen[o, word] for o in size if o != c), others)
            ranked.append((rest - share, word, float(share), float(rest)))
        expected += [(c, i + 1, *row[1:]) for i, row in enumerate(sorted(ranked)[:10])]
    assert sorted(map(tuple, names.cluster_name_words(spark, root).collect())) == sorted(expected)


def test_telling_words_of_a_single_cluster_and_of_none(spark):
    # Names made up for the test.
    one = spark.createDataFrame([("b a", 2), ("a", 2), (None, 2), ("", 2)], NAMED)
    assert [tuple(r) for r in telling_words(word_counts(one)).orderBy("rank").collect()] == [
        (2, 1, "a", 0.5, 0.0), (2, 2, "b", 0.25, 0.0)]
    assert telling_words(word_counts(one.limit(0))).count() == 0


def test_clusters_by_name_on_odd_names(spark):
    # Names made up for the test.
    taught = spark.createDataFrame([("oat milk", 1), ("oat", 1), ("ham", 0), ("milk", 2), (None, 1)], NAMED)
    asked = spark.createDataFrame([(1, "oat"), (2, "ham"), (3, None), (4, ""), (5, "unknown"), (6, "oat")], "id int, plain string")
    got = {r["id"]: r["cluster"] for r in clusters_by_name(asked, word_counts(taught), 3).collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 1, 5: 1, 6: 1}
    untaught = clusters_by_name(asked, word_counts(taught.limit(0)), 3)
    assert {r["cluster"] for r in untaught.collect()} == {0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejected_products_are_classified_by_name(spark, scale):
    root = f"{data_root()}/{scale}"
    raw, cluster = raw_names(spark, root), clusters(spark, root)
    rows = names.classify_rejected_products(spark, root).collect()
    held = {key for key in cluster if key // 10 % 10 == 0}
    assert {r["id"] for r in rows if r["held_out"]} == held
    assert sorted(r["id"] for r in rows if not r["held_out"]) == sorted(raw.keys() - cluster.keys())
    by_name = {}
    assert all(by_name.setdefault(raw[r["id"]], r["cluster"]) == r["cluster"] for r in rows)
    assert len(held) >= 200 and fmean(r["cluster"] == cluster[r["id"]] for r in rows if r["held_out"]) >= 0.65


def test_missing_nutrients_are_nearer_than_one_constant(spark, tables_medium):
    got = {r["id"]: r for r in names.estimate_missing_nutrients(spark, tables_medium).collect()}
    given = {r["id"]: r for r in prepared_products(spark, tables_medium).collect()}
    assert got.keys() == given.keys()
    for f in NUTRIENTS.features:
        assert all(f.low <= r[f.name] <= f.high for r in got.values())
        assert all(got[k][f.name] == r[f.name] for k, r in given.items() if r[f.name] is not None)
    lines = prepare_features(uploaded_lines(spark, tables_medium), NUTRIENTS, keep=("uploaded_at", "upload_id"))
    lines = lines.distinct().orderBy("uploaded_at", "upload_id").collect()
    ratios = []
    for name in ("proteins_100g", "carbohydrates_100g", "fiber_100g", "salt_100g"):
        valued = [r for r in lines if r[name] is not None]
        truth = {r["id"]: r[name] for r in valued if r["upload_id"] % 10 == 0 and r["id"] in got}
        constant = median(r[name] for r in valued if r["upload_id"] % 10)
        assert len(truth) >= 200
        ratios.append(sum(abs(got[k][name] - x) for k, x in truth.items()) / sum(abs(constant - x) for x in truth.values()))
    assert fmean(ratios) <= 0.7


def test_estimates_without_names_or_values(spark):
    # Products and lines made up for the test.
    spec = FeatureSpec((Feature("x", 0, 9), Feature("y", 0, 9)))
    lines = spark.createDataFrame([("oat", 1.0, None), ("oat", 1.0, None), ("ham", 5.0, None), ("ham", 5.0, None), (None, 5.0, None)],
                                  "plain string, x double, y double")
    products = spark.createDataFrame([(1, "oat milk", None, None), (2, None, None, 2.0), (3, "oat", 3.0, None)],
                                     "id bigint, plain string, x double, y double")
    assert sorted(map(tuple, estimated(products, lines, spec, least=2).collect())) == [
        (1, 1.0, None), (2, 5.0, 2.0), (3, 3.0, None)]
