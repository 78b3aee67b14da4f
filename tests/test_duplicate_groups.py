"""customer_duplicate_groups against a union-find over the same rows."""

import os
import unicodedata

import duckdb
import pytest

from saldo.plans.customers import customer_duplicate_groups_query


def _key(name):
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_union_find(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = duckdb.sql(f"SELECT id, nombre FROM '{d}/clientes.parquet' "
                      "WHERE id IS NOT NULL AND id <> 0").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key = {}
    for i, name in rows:
        k = _key(name)
        if not k:
            continue
        find(i)
        if k in first_by_key:
            a, b = find(i), find(first_by_key[k])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_by_key[k] = i
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            for i in members:
                want[i] = (min(members), len(members))
    got = {r.id: (r.group_id, r.group_size) for r in
           customer_duplicate_groups_query(spark, d).collect()}
    assert got == want
