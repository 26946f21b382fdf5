import pytest

from taquilla.plans import reports
from tests.oracle import assert_same

CASES = [
    (reports.occupancy_by_city_year, reports.OCCUPANCY_BY_CITY_YEAR_SQL),
    (reports.kpi_base_by_city_month, reports.KPI_BASE_BY_CITY_MONTH_SQL),
    (reports.film_kpis, reports.FILM_KPIS_SQL),
    (reports.top_city_by_year, reports.TOP_CITY_BY_YEAR_SQL),
    (reports.summary_cards, reports.SUMMARY_CARDS_SQL),
    (reports.revenue_growth_by_year, reports.REVENUE_GROWTH_BY_YEAR_SQL),
    (reports.city_rank_for_selected_cities, reports.CITY_RANK_FOR_SELECTED_CITIES_SQL),
    (reports.star_view_job, reports.STAR_VIEW_SQL),
    (reports.occupancy_by_zone_month, reports.OCCUPANCY_BY_ZONE_MONTH_SQL),
    (reports.premium_share_by_theatre, reports.PREMIUM_SHARE_BY_THEATRE_SQL),
    (reports.city_kpis, reports.CITY_KPIS_SQL),
    (reports.daily_tickets_prior_year, reports.DAILY_TICKETS_PRIOR_YEAR_SQL),
    (reports.revenue_growth_by_month, reports.REVENUE_GROWTH_BY_MONTH_SQL),
    (reports.revenue_growth_by_city_year, reports.REVENUE_GROWTH_BY_CITY_YEAR_SQL),
    (reports.premium_share_by_city_year, reports.PREMIUM_SHARE_BY_CITY_YEAR_SQL),
    (reports.room_type_kpis, reports.ROOM_TYPE_KPIS_SQL),
    (reports.weekday_occupancy_by_city, reports.WEEKDAY_OCCUPANCY_BY_CITY_SQL),
    (reports.weekday_summary_total, reports.WEEKDAY_SUMMARY_TOTAL_SQL),
    (reports.film_rank_by_city, reports.FILM_RANK_BY_CITY_SQL),
    (reports.top_film_by_month, reports.TOP_FILM_BY_MONTH_SQL),
    (reports.occupancy_mean_vs_pooled_by_room_type, reports.OCCUPANCY_MEAN_VS_POOLED_BY_ROOM_TYPE_SQL),
    (reports.occupancy_by_theatre, reports.OCCUPANCY_BY_THEATRE_SQL),
    (reports.film_demand_by_genre, reports.FILM_DEMAND_BY_GENRE_SQL),
    (reports.film_rank_by_year, reports.FILM_RANK_BY_YEAR_SQL),
    (reports.weekday_kpis, reports.WEEKDAY_KPIS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
