"""Connected components: how often a graph is rewritten, and joining components."""

import pytest

from saldo.operators.graph import components_of_pairs, merged_components


def _found(df):
    return {r["node"]: r["component"] for r in df.collect()}


@pytest.mark.parametrize("pairs, stored", [
    ([(1, 5), (1, 6), (7, 1), (2, 8), (3, 3)], 1),   # done as it comes
    ([(1, 5), (5, 6), (2, 8)], 2)])                  # done after one round
def test_no_round_without_work(spark, monkeypatch, pairs, stored):
    df, calls = spark.createDataFrame(pairs, "a long, b long"), []
    kept = type(df).checkpoint
    monkeypatch.setattr(type(df), "checkpoint",
                        lambda self, *a, **k: calls.append(1) or kept(self, *a, **k))
    found = _found(components_of_pairs(df))
    assert found == {n: 2 if n in (2, 8) else 3 if n == 3 else 1 for p in pairs for n in p}
    assert len(calls) == stored


def test_merged_components(spark):
    components = spark.createDataFrame([(1, 1), (4, 1), (2, 2), (5, 2), (3, 3)],
                                       "node long, component long")
    pairs = spark.createDataFrame([(2, 1), (9, 2), (8, 7)], "a long, b long")
    merged = merged_components(components, pairs)
    assert merged.count() == 8
    assert _found(merged) == {1: 1, 4: 1, 2: 1, 5: 1, 9: 1, 3: 3, 7: 7, 8: 7}
    assert _found(merged_components(components, pairs.limit(0))) == _found(components)
