from pyspark.sql import functions as F

from taquilla.functions import clean_text, match_key, normalize_room_type, stem, to_date_ts, to_double, to_whole
from taquilla.functions.text import WHITE_SPACE


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_rules(spark):
    got = _one(spark, ["  Juan\t", "a\r\nb", "None", "none", "nan", "NaN", "", "   ", None, " x  y "], clean_text)
    assert got == ["Juan", "a  b", None, "none", None, "NaN", None, None, None, "x  y"]


def test_clean_text_is_idempotent(spark):
    values = ["  Juan\t", "a\r\nb", " hola　", "x"]
    once = _one(spark, values, clean_text)
    twice = _one(spark, once, clean_text)
    assert once == twice


def test_every_kind_of_outer_white_space_goes(spark):
    values = [before + word + after for word in ("a\tb", "ñ", "~", "!") for w in WHITE_SPACE for before, after in ((w, ""), ("", w), (w, w))]
    assert _one(spark, values, clean_text) == [word for word in ("a b", "ñ", "~", "!") for _ in range(3 * len(WHITE_SPACE))]


def test_whole_numbers(spark):
    got = _one(spark, ["120", "120.0", "-3", "2.5", "abc", "1,5", "2147483648", None, "1e3"], to_whole)
    assert got == [120, 120, -3, None, None, None, 2147483648, None, 1000]


def test_decimal_numbers(spark):
    got = _one(spark, ["14500.00", "1,5", "abc", "0.004", ".5", "2D", "3D", "-1e2"], to_double)
    assert got == [14500.0, None, None, 0.004, 0.5, None, None, -100.0]


def test_dates_day_first_and_iso(spark):
    got = _one(spark, ["03/04/2024", "3-4-2024", "3.4.2024", "2024-04-03", "2024-04-03 10:11:12", "31/02/2024", "2024/04/03", "x"],
               lambda c: F.date_format(to_date_ts(c), "yyyy-MM-dd HH:mm:ss"))
    assert got == ["2024-04-03 00:00:00"] * 4 + ["2024-04-03 10:11:12", None, None, None]


def test_room_types(spark):
    got = _one(spark, [" vip ", "imax", None, "2d", "XD", "4DX"], normalize_room_type)
    assert got == ["VIP", None, None, "2D", "XD", None]


def test_match_key_ignores_case_accents_and_padding(spark):
    decomposed = "Bogotá"
    got = _one(spark, ["Bogotá", "BOGOTA", " bogotá\t", decomposed, "Bogotá  D.C."], match_key)
    assert got[:4] == ["bogota"] * 4
    assert got[4] == "bogota  d.c."


def test_stem(spark):
    got = _one(spark, ["ventas_2024_08_p00_00001.XLSX", "entrada/a.b.csv", "sin_extension"], stem)
    assert got == ["ventas_2024_08_p00_00001", "a.b", "sin_extension"]


def test_keys_ignore_accents_of_all_latin_letters(spark):
    words = ["Tiếng", "tieng", "TIẾNG ", "Tie\u0302\u0301ng"]
    keys = spark.createDataFrame([(w,) for w in words], "w string").select(match_key("w")).distinct().collect()
    assert [k[0] for k in keys] == ["tieng"]
