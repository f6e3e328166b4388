from pyspark.sql import functions as F

from tillsight.functions.labels import currency_label, delta_label, short_name
from tillsight.functions.parsing import coerce_quantity, parse_money, parse_ts


def one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money_rule(spark):
    got = one(spark, parse_money, ["₹1,23,456.50", "-$5", "(500)", "Rs. 1,200", "1.234,56", "10-20", "1.2.3",
                                   "free", "", None, "-₹45.00", "Rs. 1,234.50", "₹ 1234.50 "])
    assert got == [123456.5, -5.0, 500.0, 0.12, 1.23456, None, None, None, None, None, -45.0, None, 1234.5]


def test_quantity_rule(spark):
    got = one(spark, coerce_quantity, ["3", " 3 ", "2.0", "1,000", "two", None, "", "1e999", "NaN", "5d", "-1.5e1"])
    assert got == [3.0, 3.0, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, -15.0]


def test_dates_are_strict(spark):
    got = one(spark, lambda c: parse_ts(c, "dd/MM/yyyy"), ["31/02/2024", "05/03/2024", "5/3/2024x"])
    assert got[0] is None and got[1].month == 3 and got[2] is None
    got = one(spark, lambda c: parse_ts(c, "yyyy-MM-dd"), ["2024-03-05 14:22:10", "2024-03-05"])
    assert got[0] is None and got[1].day == 5


def test_currency_labels(spark):
    got = one(spark, currency_label, [999.5, 1250.0, 99999.0, 100000.0, 10000000.0, -250000.0], "double")
    assert got == ["₹1,000", "₹1.2K", "₹100.0K", "₹1.0L", "₹1.0Cr", "₹-250,000"]


def test_delta_and_name_labels(spark):
    assert one(spark, delta_label, [66.66, -25.0], "double") == ["▲ 66.7% vs prev month", "▼ 25.0% vs prev month"]
    long_name = "A" * 23
    assert one(spark, lambda c: short_name(c, 22), [long_name, "Tea"]) == ["A" * 22 + "…", "Tea"]
    assert one(spark, lambda c: short_name(c, 22, False), [long_name]) == ["A" * 22]
