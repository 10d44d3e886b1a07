"""What changed between loads: reference SQL, and laws on made-up tables."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moraflow import schemas as S
from moraflow.plans import history, jobs
from moraflow.plans import history_sql as Q
from moraflow.plans.links import linked_customers
from moraflow.plans.model import DerivedStar
from moraflow.sources import tables as T
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (jobs.dimension_changes, Q.DIMENSION_CHANGES_SQL),
    (jobs.overdue_roll_forward, Q.OVERDUE_ROLL_FORWARD_SQL),
    (jobs.vintage_arrears, Q.VINTAGE_ARREARS_SQL),
    (jobs.slice_revisions, Q.SLICE_REVISIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), data_dir(scale), sql)


def staged(spark, rows):
    """Staged rows from dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in S.STAGING_COLUMNS) for r in rows], S.STAGING_SCHEMA)


def test_last_change_is_the_current_value(spark):
    tables = data_dir("sf0.01")
    star = DerivedStar(T.staged_reports(spark, tables), T.feed_settings(spark, tables))
    order = F.struct("fecha_carga", "orden")
    changes = jobs.dimension_changes(spark, tables).where("dimension = 'cliente' and atributo = 'telefono_1'").join(T.feed_settings(spark, tables), "empresa", "left")
    last = changes.groupBy("clave").agg(F.max_by(F.struct("valor_nuevo"), order).alias("last"))
    joined = last.join(star.members("cliente"), F.col("clave") == F.col("cedula"))
    assert joined.count() == last.count() > 0
    assert joined.where(~F.col("last.valor_nuevo").eqNullSafe(F.col("telefono_1"))).count() == 0


def test_balances_carry_over(spark):
    found = defaultdict(list)
    for r in sorted(jobs.overdue_roll_forward(spark, data_dir("sf0.01")).collect()):
        assert r.saldo_inicial + r.entradas + r.aumentos - r.reducciones - r.salidas == r.saldo_final
        found[r.empresa].append(r)
    for rows in found.values():
        assert all(a.saldo_final == b.saldo_inicial and a.fecha_carga == b.fecha_anterior for a, b in zip(rows, rows[1:]))


def test_cohorts_add_up_to_the_fact(spark):
    tables = data_dir("sf0.01")
    cohorts = {(r.empresa, r.fecha_carga): r.n for r in jobs.vintage_arrears(spark, tables).groupBy("empresa", "fecha_carga").agg(F.sum("contratos").alias("n")).collect()}
    fact = {(r.empresa, r.fecha_carga): r.n for r in jobs.rebuild_star_rows(spark, tables).groupBy("empresa", "fecha_carga").agg(F.count("*").alias("n")).collect()}
    assert cohorts and cohorts.items() <= fact.items()


def test_order_and_repeats_of_events_do_not_matter(spark):
    events = T.run_events(spark, data_dir("sf0.001"))
    again = events.withColumn("event_id", F.col("event_id") + 10**9)
    shuffled = events.unionByName(again).orderBy(F.rand(3))
    one, other = (sorted(map(str, history.slice_revisions(e).collect())) for e in (events, shuffled))
    assert one == other and one


def expected_groups(rows):
    """Union-find over (customer, device or number)."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    customers = set()
    for r in rows:
        said = lambda v: v is not None and v.strip(" ").lower() not in ("", "null")
        if not said(r["cedula"]):
            continue
        customers.add(r["cedula"])
        find(("c", r["cedula"]))
        for column in ("telefono_1", "telefono_2", "telefono_final", "telefono_ref"):
            digits = "".join(ch for ch in r.get(column) or "" if ch in "0123456789")
            if len(digits) >= 7:
                parent[find(("t", digits))] = find(("c", r["cedula"]))
        if said(r.get("imei")):
            parent[find(("i", r["imei"]))] = find(("c", r["cedula"]))
    groups = defaultdict(list)
    for c in customers:
        groups[find(("c", c))].append(c)
    return sorted((c, min(g, key=str.encode), len(g)) for g in groups.values() for c in g)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linked_customers_of_the_tables(spark, scale):
    rows = [r.asDict() for r in T.staged_reports(spark, data_dir(scale)).collect()]
    assert sorted(map(tuple, jobs.linked_customers(spark, data_dir(scale)).collect())) == expected_groups(rows)


def test_long_chains_and_common_numbers(spark):
    """Made up: a chain of 500 customers, a phone that 3,000 share in two spellings, and
    values that link nobody."""
    chain = [{"cedula": f"c{k:04}", "imei": f"i{k // 2}"} for k in range(500)] + [{"cedula": f"c{k:04}", "telefono_1": f"09 000-{(k + 1) // 2:05}"} for k in range(500)]
    common = [{"cedula": f"m{k}", "telefono_ref" if k % 2 else "telefono_2": "(099) 123-45-67" if k % 3 else "0991234567"} for k in range(3000)]
    odd = [{"cedula": c, "imei": i, "telefono_1": t} for c, i, t in [("x", " NULL ", "12-34"), ("y", "null", "12-34"), ("Ñ", "", "no"), (None, "i1", None), (" ", "i1", None), ("z ", "q", None), ("z", "q ", None)]]
    rows = [*chain, *common, *odd]
    random.Random(1).shuffle(rows)
    found = linked_customers(staged(spark, rows + rows[:50]))
    assert sorted(map(tuple, found.collect())) == expected_groups(rows)
