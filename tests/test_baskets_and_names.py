"""Product sets, recommendations, near names and segments, on made-up sales and
against plain versions."""

import math
import os
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from saldo.plans.baskets import (competing_products, customer_product_recommendations,
                                 frequent_product_sets, hide_one_product)
from saldo.plans.models import customer_spend_segments_stability

SALES = "cliente_id long, producto string, monto double"


def _sales(n_customers, seed=1):
    """Made-up sales in which two groups of products go together."""
    rng = random.Random(seed)
    rows = [(None, "a", 1.0), (7, None, 1.0), (8, "", None), (8, "", 5.0)]
    for c in range(1, n_customers + 1):
        side = "abcd" if c % 2 else "efgh"
        for p in side:
            if rng.random() < 0.7:
                rows += [(c, p, 1.0), (c, f" {p.upper()} ", 2.0)]
        if rng.random() < 0.3:
            rows.append((c, rng.choice("abcdefghijklmno"), 1.0))
    return rows


def _baskets(rows):
    baskets = defaultdict(set)
    for c, p, _ in rows:
        if c is not None and p is not None:
            baskets[c].add(" ".join(unicodedata.normalize("NFC", p).split()).lower())
    return baskets


@pytest.mark.parametrize("n", [30, 97])
def test_frequent_sets_equal_brute_force(spark, n):
    rows = _sales(n)
    baskets = _baskets(rows)
    counts = Counter(s for b in baskets.values() for k in range(1, len(b) + 1)
                     for s in combinations(sorted(b), k))
    total = len(baskets)
    expected = {s: c for s, c in counts.items() if len(s) > 1 and 10 * c >= total}
    got = frequent_product_sets(spark.createDataFrame(rows, SALES)).collect()
    assert {tuple(r["products"]): r["customers"] for r in got} == expected
    assert len(got) == len(expected) and max(map(len, expected)) > 2
    for r in got:
        chance = 1.0
        for p in r["products"]:
            chance *= counts[p,] / total
        assert r["share"] == pytest.approx(r["customers"] / total)
        assert r["lift"] == pytest.approx(r["share"] / chance)


def test_sets_and_recommendations_without_sales(spark):
    none = spark.createDataFrame([], SALES)
    assert frequent_product_sets(none).count() == 0
    assert customer_product_recommendations(none).count() == 0


def _hits_of_popularity(kept, hidden):
    counts = Counter(p for b in kept.values() for p in b)
    order = sorted(counts, key=lambda p: (-counts[p], p))
    return sum(hidden[c] in [p for p in order if p not in b][:10] for c, b in kept.items())


def test_recommendations_keep_their_rules_and_reach_popularity(spark, data_root):
    ventas = spark.read.parquet(os.path.join(data_root, "sf0.01", "ventas.parquet"))
    baskets = _baskets((r["cliente_id"], r["producto"], 0)
                       for r in ventas.select("cliente_id", "producto").distinct().collect())
    hidden = {c: sorted(b)[c % len(b)] for c, b in baskets.items() if len(b) > 1}
    kept = {c: baskets[c] - {p} for c, p in hidden.items()}
    got = defaultdict(list)
    for r in customer_product_recommendations(ventas).orderBy("cliente_id", "rank").collect():
        assert r["hidden"] == hidden[r["cliente_id"]]
        got[r["cliente_id"]].append((r["rank"], r["producto_norm"]))
    products = set().union(*kept.values())
    for c, b in kept.items():
        ranks, names = zip(*got[c])
        assert ranks == tuple(range(1, min(10, len(products - b)) + 1))
        assert len(set(names)) == len(names) and not b & set(names) and products >= set(names)
    hits = sum(hidden[c] in dict(got[c]).values() for c in kept)
    assert hits >= 0.9 * _hits_of_popularity(kept, hidden)


def test_recommendations_learn_what_goes_together(spark):
    """Customers of one side get that side's products first."""
    ventas = spark.createDataFrame(_sales(400), SALES)
    kept = {r["cliente_id"]: set(r["kept"]) for r in hide_one_product(
        spark.createDataFrame([(c, p) for c, b in _baskets(_sales(400)).items() for p in b],
                              "cliente_id long, producto_norm string")).collect()}
    first = customer_product_recommendations(ventas).where("rank = 1").collect()
    sure = [r for r in first if len(kept[r["cliente_id"]] & set("abcd")) == 2
            and not kept[r["cliente_id"]] - set("abcd")]
    assert len(sure) > 20
    assert sum(r["producto_norm"] in "abcd" for r in sure) > 0.9 * len(sure)


def test_only_products_that_can_win_compete(spark):
    """Unrelated to the ten best, or too rarely bought to outdo them."""
    popularity = spark.createDataFrame(
        [(f"p{i:02}", 1000 // i, i) for i in range(1, 31)],
        "producto_norm string, buyers long, place long")
    baskets = spark.createDataFrame([(1, [1, 2]), (2, [3])], "cliente_id long, places array<long>")
    reach = {20: math.log(50) + 1.0, 30: math.log(33) + 0.1}   # to beat: log(1000 / 12 or 11)
    related = spark.createDataFrame(
        [(1, 20, 1.0, reach[20]), (1, 30, 0.1, reach[30]), (1, 2, 9.0, 99.0), (3, 30, 0.1, reach[30])],
        "place long, other long, affinity double, reach double")
    got = sorted(map(tuple, competing_products(baskets, popularity, related).collect()))
    assert got == sorted([(1, i, 0.0) for i in range(3, 13)] + [(1, 20, 0.5)]
                         + [(2, i, 0.0) for i in (1, 2, *range(4, 12))])


def _one_change(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_are_ordered_large_and_stable(spark, data_root, folder):
    ventas, clientes = (spark.read.parquet(os.path.join(data_root, folder, f"{t}.parquet"))
                        for t in ("ventas", "clientes"))
    rows = customer_spend_segments_stability(ventas, clientes).collect()
    customers = ventas.where("cliente_id IS NOT NULL").select("cliente_id").distinct().count()
    assert len(rows) == customers == len({r["cliente_id"] for r in rows})
    members = defaultdict(list)
    for r in rows:
        members[r["segment"]].append(r)
    assert sorted(members) == list(range(1, len(members) + 1)) and 3 <= len(members) <= 10
    assert min(map(len, members.values())) >= 0.01 * customers
    medians = [sorted(r["total_monto"] or 0.0 for r in members[s])[len(members[s]) // 2]
               for s in sorted(members)]
    assert medians == sorted(medians)
    same = sum(Counter(r["refit_segment"] for r in m).most_common(1)[0][1]
               for m in members.values())
    assert same >= 0.8 * customers
