"""Hand-computed measure values on a six-showing star (made-up test data)."""

import datetime as dt
from decimal import Decimal

import pytest

from taquilla.operators.kpis import MEASURES, kpis, star_view
from taquilla.sources.star import Star, read_star

SHOWINGS = [
    # fecha, dia_semana, titulo, ciudad, tipo, capacidad, boletos, precio
    ("2023-03-03", "Viernes", "Alba", "Bogotá", "2D", 100, 50, 10000),
    ("2023-03-04", "Sábado", "Brisa", "Cali", "VIP", 50, 40, 20000),
    ("2023-12-30", "Sábado", "Alba", "Bogotá", "3D", 200, 100, 12000),
    ("2024-03-01", "Viernes", "Alba", "Bogotá", "2D", 100, 70, 10000),
    ("2024-03-02", "Sábado", "Brisa", "Bogotá", "XD", 200, 180, 15000),
    ("2024-12-31", "Martes", "Cumbre", "Medellín", "2D", 100, 55, 8000),
]
TYPES = {"2D": 1, "3D": 2, "VIP": 3, "XD": 4}


@pytest.fixture(scope="module")
def star(spark):
    ts = dt.datetime(2024, 1, 1)
    films = {t: i + 1 for i, t in enumerate(["Alba", "Brisa", "Cumbre"])}
    cities = {c: i + 1 for i, c in enumerate(["Bogotá", "Cali", "Medellín"])}
    rooms = {c: i + 1 for i, c in enumerate([100, 50, 200])}
    dates = {}
    fact = []
    for n, (fecha, dia, titulo, ciudad, tipo, cap, bol, precio) in enumerate(SHOWINGS, start=1):
        d = dt.date.fromisoformat(fecha)
        dates[d] = dia
        fact.append((n, films[titulo], cities[ciudad], int(fecha.replace("-", "")), TYPES[tipo], rooms[cap], bol,
                     Decimal(precio), Decimal(precio * bol), ts))
    mk = spark.createDataFrame
    return Star(
        dim_tipo_sala=mk([(i, t) for t, i in TYPES.items()], "id_tipo_sala long, tipo string"),
        dim_fecha=mk([(int(d.strftime("%Y%m%d")), d, d.year, d.month, d.day, l) for d, l in dates.items()],
                     "id_fecha long, fecha date, anio int, mes int, dia int, dia_semana string"),
        dim_pelicula=mk([(i, t, "Drama", "Todos", 100, dt.date(2022, 1, 1), ts, "u", None, None) for t, i in films.items()],
                        "id_pelicula long, titulo string, genero string, clasificacion string, duracion int, fecha_estreno date, "
                        "fecha_creacion timestamp_ntz, usuario_creacion string, fecha_modificacion timestamp_ntz, usuario_modificacion string"),
        dim_teatro=mk([(i, f"Teatro {c}", c, "Centro", ts, "u", None, None) for c, i in cities.items()],
                      "id_teatro long, nombre_teatro string, ciudad string, zona string, fecha_creacion timestamp_ntz, "
                      "usuario_creacion string, fecha_modificacion timestamp_ntz, usuario_modificacion string"),
        dim_sala=mk([(i, "Sala", 1, c, ts, "u", None, None) for c, i in rooms.items()],
                    "id_sala long, titulo string, numero_sala int, capacidad int, fecha_creacion timestamp_ntz, "
                    "usuario_creacion string, fecha_modificacion timestamp_ntz, usuario_modificacion string"),
        fact_ventas_boletos=mk(fact, "id_fact long, id_pelicula long, id_teatro long, id_fecha long, id_tipo_sala long, "
                                     "id_sala long, boletos_vendidos int, precio_boleto decimal(10,2), "
                                     "ingreso_total decimal(12,2), fecha_carga timestamp_ntz"),
    )


def test_grand_total(star):
    r = kpis(star, ["tickets", "revenue", "showings", "seats", "occupancy_pct", "occupancy_color",
                    "mean_occupancy_pct", "weekday_avg_tickets", "premium_revenue", "standard_revenue",
                    "premium_share_pct", "top_film", "top_city"]).first()
    assert (r.tickets, r.revenue, r.showings, r.seats) == (495, Decimal("6340000.00"), 6, 750)
    assert r.occupancy_pct == pytest.approx(66.0) and r.occupancy_color == "#F39C12"
    assert r.mean_occupancy_pct == pytest.approx(65.8333, abs=1e-4)
    assert r.weekday_avg_tickets == pytest.approx(165.0)
    assert (r.premium_revenue, r.standard_revenue) == (Decimal("3500000.00"), Decimal("2840000.00"))
    assert r.premium_share_pct == pytest.approx(55.2050, abs=1e-4)
    assert (r.top_film, r.top_city) == ("Alba", "Bogotá")


def test_year_growth(star):
    rows = {r.anio: r for r in kpis(star, ["revenue", "revenue_prior_year", "revenue_growth_pct", "revenue_growth_color"], by=["anio"]).collect()}
    assert rows[2023].revenue == Decimal("2500000.00") and rows[2023].revenue_prior_year is None
    assert rows[2023].revenue_growth_pct == 0 and rows[2023].revenue_growth_color == "#F39C12"
    assert rows[2024].revenue_prior_year == Decimal("2500000.00")
    assert rows[2024].revenue_growth_pct == pytest.approx(53.6) and rows[2024].revenue_growth_color == "#27AE60"


def test_title_rank_and_occupancy(star):
    rows = {r.titulo: r for r in kpis(star, ["film_rank", "film_occupancy_pct"], by=["titulo"]).collect()}
    assert {t: r.film_rank for t, r in rows.items()} == {"Alba": 1, "Brisa": 1, "Cumbre": 2}
    assert [rows[t].film_occupancy_pct for t in ("Alba", "Brisa", "Cumbre")] == pytest.approx([55, 88, 55])


def test_weekday_occupancy(star):
    rows = {r.dia_semana: r for r in kpis(star, ["weekday_occupancy_pct", "weekday_color"], by=["dia_semana"]).collect()}
    assert rows["Viernes"].weekday_occupancy_pct == pytest.approx(60)
    assert rows["Sábado"].weekday_occupancy_pct == pytest.approx(71.1111, abs=1e-4)
    assert rows["Martes"].weekday_occupancy_pct == 55
    assert {r.weekday_color for r in rows.values()} == {"#F39C12"}


def test_city_growth_in_2024(star):
    rows = {r.ciudad: r for r in kpis(star, ["city_growth_pct", "city_growth_color"], by=["ciudad"], filters={"anio": 2024}).collect()}
    assert rows["Bogotá"].city_growth_pct == pytest.approx(66.6667, abs=1e-4) and rows["Bogotá"].city_growth_color == "#27AE60"
    assert rows["Cali"].city_growth_pct == -100 and rows["Cali"].city_growth_color == "#E74C3C"
    assert rows["Medellín"].city_growth_pct == 0 and rows["Medellín"].city_growth_color == "#F39C12"


def test_premium_replaces_room_type(star):
    rows = {r.tipo: r for r in kpis(star, ["premium_revenue", "premium_share_pct"], by=["tipo"]).collect()}
    assert {r.premium_revenue for r in rows.values()} == {Decimal("3500000.00")}
    assert rows["2D"].premium_share_pct == pytest.approx(213.4146, abs=1e-4)


def test_rank_filter_is_lifted(star):
    rows = kpis(star, ["tickets", "city_rank"], by=["ciudad"], filters={"ciudad": ["Cali"]}).collect()
    assert [(r.ciudad, r.tickets, r.city_rank) for r in rows] == [("Cali", 40, 3)]


def test_shuffle_path_gives_same_answers(star):
    by = ["id_teatro", "ciudad", "anio"]
    ms = ["tickets", "seats", "mean_occupancy_pct", "revenue", "revenue_prior_year", "city_rank", "top_film"]
    broadcast = sorted(map(tuple, kpis(star, ms, by=by).collect()), key=repr)
    shuffled = sorted(map(tuple, kpis(star, ms, by=by, max_broadcast_bytes=0).collect()), key=repr)
    assert broadcast == shuffled


def relations(df):
    """The tables that a plan reads, the innermost join's first."""
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Relation [" in line]


def test_dimensions_too_big_to_broadcast_are_joined_once(spark, sf0001):
    report = kpis(read_star(spark, sf0001), MEASURES, by=["ciudad", "anio"], max_broadcast_bytes=0)
    # premium revenue needs another grouping and reads the fact itself
    assert sum("id_fact#" in table for table in relations(report)) == 1


def test_rank_of_a_filtered_film_counts_all_titles(star):
    rows = kpis(star, ["tickets", "film_rank", "revenue_prior_year"], by=["ciudad"], filters={"titulo": "Brisa"}).collect()
    assert {r.ciudad: (r.tickets, r.film_rank) for r in rows} == {"Bogotá": (180, 2), "Cali": (40, 1)}


def test_view_joins_rooms_before_any_text(spark, sf0001):
    fact, rooms, *_ = relations(star_view(read_star(spark, sf0001)))
    assert "id_fact#" in fact and "numero_sala#" in rooms
