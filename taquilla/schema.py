"""Warehouse schemas, natural keys, rules and the report's fixed thresholds."""

from __future__ import annotations

from pyspark.sql import types as T

_AUDIT = [
    T.StructField("fecha_creacion", T.TimestampNTZType(), False),
    T.StructField("usuario_creacion", T.StringType(), False),
    T.StructField("fecha_modificacion", T.TimestampNTZType(), True),
    T.StructField("usuario_modificacion", T.StringType(), True),
]

# The six star tables. Only the modification audit pair and the stored
# revenue may be null.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_tipo_sala": T.StructType(
        [
            T.StructField("id_tipo_sala", T.LongType(), False),
            T.StructField("tipo", T.StringType(), False),
        ]
    ),
    "dim_fecha": T.StructType(
        [
            T.StructField("id_fecha", T.LongType(), False),
            T.StructField("fecha", T.DateType(), False),
            T.StructField("anio", T.IntegerType(), False),
            T.StructField("mes", T.IntegerType(), False),
            T.StructField("dia", T.IntegerType(), False),
            T.StructField("dia_semana", T.StringType(), False),
        ]
    ),
    "dim_pelicula": T.StructType(
        [
            T.StructField("id_pelicula", T.LongType(), False),
            T.StructField("titulo", T.StringType(), False),
            T.StructField("genero", T.StringType(), False),
            T.StructField("clasificacion", T.StringType(), False),
            T.StructField("duracion", T.IntegerType(), False),
            T.StructField("fecha_estreno", T.DateType(), False),
        ]
        + _AUDIT
    ),
    "dim_teatro": T.StructType(
        [
            T.StructField("id_teatro", T.LongType(), False),
            T.StructField("nombre_teatro", T.StringType(), False),
            T.StructField("ciudad", T.StringType(), False),
            T.StructField("zona", T.StringType(), False),
        ]
        + _AUDIT
    ),
    "dim_sala": T.StructType(
        [
            T.StructField("id_sala", T.LongType(), False),
            T.StructField("titulo", T.StringType(), False),
            T.StructField("numero_sala", T.IntegerType(), False),
            T.StructField("capacidad", T.IntegerType(), False),
        ]
        + _AUDIT
    ),
    "fact_ventas_boletos": T.StructType(
        [
            T.StructField("id_fact", T.LongType(), False),
            T.StructField("id_pelicula", T.LongType(), False),
            T.StructField("id_teatro", T.LongType(), False),
            T.StructField("id_fecha", T.LongType(), False),
            T.StructField("id_tipo_sala", T.LongType(), False),
            T.StructField("id_sala", T.LongType(), False),
            T.StructField("boletos_vendidos", T.IntegerType(), False),
            T.StructField("precio_boleto", T.DecimalType(10, 2), False),
            T.StructField("ingreso_total", T.DecimalType(12, 2), True),
            T.StructField("fecha_carga", T.TimestampNTZType(), False),
        ]
    ),
}

DIMENSIONS = ("dim_tipo_sala", "dim_fecha", "dim_pelicula", "dim_teatro", "dim_sala")
FACT = "fact_ventas_boletos"
STAR_TABLES = DIMENSIONS + (FACT,)

# Surrogate key of each table.
KEY = {
    "dim_tipo_sala": "id_tipo_sala",
    "dim_fecha": "id_fecha",
    "dim_pelicula": "id_pelicula",
    "dim_teatro": "id_teatro",
    "dim_sala": "id_sala",
    "fact_ventas_boletos": "id_fact",
}

# Natural keys used to match incoming sales with stored members.
NATURAL_KEY = {
    "dim_tipo_sala": ("tipo",),
    "dim_fecha": ("fecha",),
    "dim_pelicula": ("titulo", "genero", "clasificacion", "duracion", "fecha_estreno"),
    "dim_teatro": ("nombre_teatro", "ciudad"),
    "dim_sala": ("titulo", "numero_sala", "capacidad"),
}

# Fixed ids of the four room types.
ROOM_TYPE_IDS = {"2D": 1, "3D": 2, "VIP": 3, "XD": 4}
PREMIUM_TYPES = ("VIP", "XD")
STANDARD_TYPES = ("2D", "3D")

# Maximum text lengths, in characters, of the star's text columns.
TEXT_LENGTH = {
    "dim_pelicula": {"titulo": 200, "genero": 60, "clasificacion": 10, "usuario_creacion": 50, "usuario_modificacion": 50},
    "dim_teatro": {"nombre_teatro": 200, "ciudad": 100, "zona": 100, "usuario_creacion": 50, "usuario_modificacion": 50},
    "dim_sala": {"titulo": 100, "usuario_creacion": 50, "usuario_modificacion": 50},
    "dim_fecha": {"dia_semana": 20},
    "dim_tipo_sala": {"tipo": 10},
}

# The wide sales layout and the 15 columns a star sync needs.
WIDE_COLUMNS = (
    "id_fact", "titulo_pelicula", "genero", "clasificacion", "duracion_minutos",
    "fecha_estreno_pelicula", "nombre_teatro", "ciudad", "zona", "numero_sala",
    "capacidad_sala", "tipo_sala", "fecha_funcion", "ano", "mes", "dia_semana",
    "es_fin_semana", "trimestre", "boletos_vendidos", "precio_boleto_cop",
    "ingreso_total_cop",
)
SYNC_REQUIRED = (
    "titulo_pelicula", "genero", "clasificacion", "duracion_minutos",
    "fecha_estreno_pelicula", "nombre_teatro", "ciudad", "zona", "numero_sala",
    "capacidad_sala", "tipo_sala", "fecha_funcion", "dia_semana",
    "boletos_vendidos", "precio_boleto_cop",
)
# Columns of the wide staging table that keep the cleaned text of typed columns, by which a sync judges them.
STAGED_TEXT = {"boletos_vendidos": "etl_boletos_texto", "precio_boleto_cop": "etl_precio_texto"}
WIDE_WHOLE = ("id_fact", "duracion_minutos", "numero_sala", "capacidad_sala", "ano", "mes", "es_fin_semana", "trimestre", "boletos_vendidos")
WIDE_DECIMAL = ("precio_boleto_cop", "ingreso_total_cop")
WIDE_DATES = ("fecha_estreno_pelicula", "fecha_funcion")

# Report thresholds (percent) and colours.
GREEN, AMBER, RED = "#27AE60", "#F39C12", "#E74C3C"
OCCUPANCY_TARGET, OCCUPANCY_WARN = 70, 55
GROWTH_TARGET = 15
FILM_TARGET = 70
WEEKDAY_PEAK, WEEKDAY_WARN = 75, 55
PREMIUM_TARGET = 40
CITY_GROWTH_TARGET = 10
SEAT_TARGET_SHARE = "0.70"

# Status labels shown by the report, exactly as displayed.
OCCUPANCY_LABELS = ("✅ Meta cumplida", "⚠️ Bajo meta")
GROWTH_LABELS = ("✅ Meta cumplida (+15%)", "⚠️ Crecimiento insuficiente")
FILM_LABELS = ("✅ Alta demanda", "⚠️ Demanda insuficiente")
WEEKDAY_LABELS = ("📈 Horario pico", "📉 Horario bajo")
PREMIUM_LABELS = ("✅ Salas premium superaron meta", "⚠️ Salas premium bajo meta 40%")
CITY_GROWTH_LABELS = ("✅ Ciudad en crecimiento", "⚠️ Crecimiento bajo meta")
