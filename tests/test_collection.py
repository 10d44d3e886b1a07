"""Collection reports: reference SQL, and laws on made-up contracts."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from moraflow.plans import collection, jobs
from moraflow.plans import collection_sql as Q
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (jobs.collection_call_list, Q.COLLECTION_CALL_LIST_SQL),
    (jobs.instalment_forecast, Q.INSTALMENT_FORECAST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), data_dir(scale), sql)


def test_schedules(spark):
    """Invented contracts: monthly from a 31st, weekly with a tiny instalment, and without a plan."""
    day = dt.date(2026, 1, 31)
    rows = [
        ("A", day, "1", Decimal(250), Decimal(100), "3 meses"),
        ("A", day, "2", Decimal(10**9), Decimal("0.01"), "1 Semana "),
        ("A", day, "3", Decimal(70), None, "2 QUINCENAS"),
        ("A", day, "4", Decimal(30), Decimal(5), "2 DIAS"),
        ("A", day, "5", Decimal(0), Decimal(5), "2 MESES"),
        ("A", day - dt.timedelta(1), "6", Decimal(99), Decimal(5), "2 MESES"),
    ]
    schema = "empresa string, fecha_carga date, numero_contrato string, monto_por_cobrar decimal(24,6), valor_cuota decimal(24,6), plazo string"
    found = {(r.grupo, r.mes and r.mes.month): (r.contratos, r.esperado) for r in collection.instalment_forecast(spark.createDataFrame(rows, schema), 3).collect()}
    # Weekly payments fall on 7, 14, 21 and 28 February, and 7, 14, 21 and 28 March.
    assert found == {
        ("mes", 2): (2, Decimal("100.04")),
        ("mes", 3): (2, Decimal("100.04")),
        ("despues", None): (2, Decimal(50) + 10**9 - Decimal("0.08")),
        ("sin_plan", None): (2, Decimal(100)),
    }


def test_segments_keep_their_laws(spark):
    rows = jobs.payer_segments(spark, data_dir("sf0.01")).collect()
    assert len({r.cedula for r in rows}) == len(rows) > 0
    points = np.array([[r[f] for f in collection.FEATURES] for r in rows])
    points = points / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    segment = np.array([r.segmento for r in rows])
    assert set(segment) == {1, 2, 3, 4, 5}
    means = np.array([points[segment == s].mean(axis=0) for s in range(1, 6)])
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    own = distances[np.arange(len(rows)), segment - 1]
    assert np.mean(own <= distances.min(axis=1) + 1e-9) >= 0.99
    assert (np.diff(means[:, 0]) >= 0).all()
    together = defaultdict(set)
    for r in rows:
        together[tuple(r[f] for f in collection.FEATURES)].add(r.segmento)
    assert all(len(s) == 1 for s in together.values())
    # No other division found from many random starts is much tighter.
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(30):
        centres = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(40):
            near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[near == s].mean(axis=0) if (near == s).any() else centres[s] for s in range(5)])
        best = min(best, ((points - centres[near]) ** 2).sum())
    assert own.sum() <= 1.2 * best


@pytest.mark.parametrize("different", [0, 1, 3, 6])
def test_few_kinds_of_customers(spark, different):
    rows = [(str(i), "MORA" if i % different % 2 else "EXCLUIDO", "AL_DIA", Decimal(i % different), Decimal(10)) for i in range(3 * different)]
    fact = spark.createDataFrame(rows, "cedula string, clasificacion string, estado_dias string, dias_impago decimal(24,6), monto_por_cobrar decimal(24,6)")
    found = collection.payer_segments(fact).collect()
    assert len(found) == len(rows)
    assert {r.segmento for r in found} == set(range(1, min(different, 5) + 1))
