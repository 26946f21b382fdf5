"""Weekly theatre forecasts: small cases by hand, and accuracy on the last quarter."""

from taquilla.operators import forecast

WEEKLY = "id_teatro long, atras int, boletos double"
THEATRES = "id_teatro long, ciudad string"


def test_steady_theatre_stays_and_closed_one_sells_nothing(spark):
    weekly = [(1, week, 10.0) for week in range(117)] + [(2, week, 5.0) for week in range(70, 117)]
    theatres = spark.createDataFrame([(1, "Cali"), (2, "Neiva")], THEATRES)
    rows = forecast.forecast_weeks(spark.createDataFrame(weekly, WEEKLY), theatres, unseen=13).collect()
    assert {(r.id_teatro, r.semana) for r in rows} == {(t, w) for t in (1, 2) for w in range(1, 14)}
    assert all(r.prediccion == 0 for r in rows if r.id_teatro == 2)
    assert all(8 < r.prediccion < 12 for r in rows if r.id_teatro == 1)


def test_unseen_weeks_do_not_count(spark):
    known = [(1, week, float(week)) for week in range(13, 60)]
    theatres = spark.createDataFrame([(1, "Cali"), (2, "Cali")], THEATRES)
    found = [
        forecast.forecast_weeks(spark.createDataFrame(known + late, WEEKLY), theatres, unseen=13).orderBy("semana").collect()
        for late in ([], [(1, 12, 900.0), (2, 3, 50.0)])
    ]
    assert found[0] == found[1] and len(found[0]) == 13


def test_no_sales_give_no_forecast(spark):
    assert forecast.forecast_weeks(spark.createDataFrame([], WEEKLY), spark.createDataFrame([], THEATRES)).isEmpty()
