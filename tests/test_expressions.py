import pytest
from pyspark.sql import functions as F

from retailwx.functions import expressions as X


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_report_band_and_binned_band(spark):
    temps = [(None,), (0.0,), (24.5,), (25.0,), (30.0,), (30.5,), (101.0,)]
    t = F.col("t")
    assert values(spark, temps, "t double", X.report_band(t)) == [
        X.HOT, X.COOL, X.COOL, X.MODERATE, X.MODERATE, X.HOT, X.HOT]
    assert values(spark, temps, "t double", X.binned_band(t, X.UNKNOWN)) == [
        X.UNKNOWN, None, X.COOL, X.COOL, X.MODERATE, X.HOT, None]
    assert values(spark, temps, "t double", X.binned_band(t)) == [
        None, None, X.COOL, X.COOL, X.MODERATE, X.HOT, None]


def test_rain_flag_treats_null_as_dry(spark):
    rows = [(0.0,), (0.1,), (None,)]
    assert values(spark, rows, "r double", X.rain_flag(F.col("r"))) == [False, True, False]


@pytest.mark.parametrize("x,text", [(0.125, "0.13"), (-12.5, "12.50"), (0.0, "0.00"),
                                    (11.3249, "11.32")])
def test_percent_text_rounds_half_up(spark, x, text):
    assert values(spark, [(x,)], "x double", X.percent_text(F.col("x"))) == [text]


def test_impact_message_zero_reads_decrease(spark):
    got = values(spark, [(0.0,), (5.0,)], "x double", X.impact_message(F.col("x")))
    assert got == ["Sales decrease by 0.00% on rainy days", "Sales increase by 5.00% on rainy days"]


def test_percent_change_guards_zero_and_null(spark):
    rows = [(110.0, 100.0), (5.0, 0.0), (None, 100.0)]
    got = values(spark, rows, "a double, b double", X.percent_change(F.col("a"), F.col("b")))
    assert got[0] == pytest.approx(10.0) and got[1] is None and got[2] is None


def test_sale_time_formats(spark):
    # made-up sale times covering every accepted and rejected shape
    rows = [("2024-03-05 10:11:12",), ("2024-03-05T10:11:12",), ("2024-03-05",),
            ("2024-13-45 10:00:00",), ("31/04/2025",), ("yesterday",), ("",), (None,),
            ("2024-02-30",), ("2024-03-05 25:00:00",)]
    got = values(spark, rows, "s string", X.sale_date(F.col("s")).cast("string"))
    assert got == ["2024-03-05", "2024-03-05", "2024-03-05", None, None, None, None, None,
                   None, None]


def test_slug(spark):
    assert values(spark, [("Alder Bay",), ("Old  Quarry",)], "c string",
                  X.slug(F.col("c"))) == ["alder_bay", "old__quarry"]
