"""Jobs over time and per drop: against SQL, and against the outcomes they add up."""

import pytest
from pyspark.sql import functions as F
from taquilla.plans import insights, sync
from tests.oracle import assert_same

CASES = [
    (insights.film_weekly_hold, insights.FILM_WEEKLY_HOLD_SQL),
    (insights.theatre_sales_gaps, insights.THEATRE_SALES_GAPS_SQL),
    (insights.revenue_growth_drivers, insights.REVENUE_GROWTH_DRIVERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_drops_add_up(spark, sf001):
    outcomes = sync.sale_outcomes(spark, sf001).groupBy("id_entrega").agg(F.count_if(F.col("motivo").isNull()).alias("n")).collect()
    late = {r.id_entrega: r for r in insights.late_sales_report(spark, sf001).collect()}
    assert {r.id_entrega: r.n for r in outcomes} == {i: r.aceptadas for i, r in late.items()}
    assert all(0 <= r.tardias <= r.aceptadas for r in late.values()) and any(r.tardias for r in late.values())
    money = insights.revenue_reconciliation(spark, sf001).collect()
    assert len(money) == len(late)
    assert all(r.declarado == r.insertado + r.ya_cargado + r.rechazado + r.diferencia for r in money)
