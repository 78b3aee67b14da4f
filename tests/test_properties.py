"""Laws of the report job on generated inputs, against plain Python."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from saldo.plans.sales import sales_report, sales_report_audit, threshold_sweep

ids = st.one_of(st.none(), st.integers(0, 4))
amounts = st.one_of(st.none(), st.just(float("nan")),
                    st.sampled_from([49.99, 50.0, 50.01, 100.0, -5.0]),
                    st.floats(-1e3, 1e3, allow_nan=False))
sales_rows = st.lists(st.tuples(ids, st.sampled_from(["a", " A", ""]), amounts),
                      max_size=25)
customer_rows = st.lists(st.tuples(ids, st.sampled_from(["n", None]),
                                   st.integers(0, 99)), max_size=8)


def _pairs(v, c):
    return [(s, k) for s in v for k in c if s[0] == k[0]]  # None == None too


def _kept(p, t):
    return [x for x in p if x[0][2] is not None and not math.isnan(x[0][2])
            and x[0][2] >= t]


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sales_rows, customer_rows)
def test_report_laws(spark, v, c):
    vs = spark.createDataFrame(v, "cliente_id long, producto string, monto double")
    cs = spark.createDataFrame(c, "id long, nombre string, edad long")
    pairs = _pairs(v, c)
    assert tuple(sales_report_audit(vs, cs).first()) == (
        len(pairs), len(_kept(pairs, 50)))
    assert sales_report(vs, cs).count() == len(_kept(pairs, 50))
    sweep = {r.umbral: r.rows_kept for r in threshold_sweep(vs, cs).collect()}
    assert sweep == {t: len(_kept(pairs, t)) for t in
                     (0.0, 25.0, 50.0, 100.0, 250.0, 1000.0)}
    counts = [sweep[t] for t in sorted(sweep)]
    assert counts == sorted(counts, reverse=True)
    assert sales_report(vs.repartition(3), cs).count() == sweep[50.0]
