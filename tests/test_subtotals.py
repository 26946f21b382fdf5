from tests.oracle import assert_same
from taquilla.plans.subtotals import MANAGEMENT_REPORT_SQL, management_report


def test_all_levels_equal_plain_sql(spark, sf0001):
    assert_same(management_report(spark, sf0001), sf0001, MANAGEMENT_REPORT_SQL)


def test_fact_is_read_once(spark, sf0001):
    plan = management_report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("boletos_vendidos#") and plan.count("Relation [id_fact#") == 1


def test_sums_of_a_film_in_a_city_are_kept_together(spark, sf0001):
    plan = management_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    innermost = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line][-1]
    keys = innermost.split("hashpartitioning(")[1].split(", ")
    assert [key.split("#")[0] for key in keys[:2]] == ["ciudad", "titulo"] and "#" not in keys[2]
