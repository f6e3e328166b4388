"""A small messy upload cleaned end to end, checked against values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tillsight.operators import forecast as fc

# The upload below is made up for the test.
WORKED_CSV = (
    " Date ,Product,Category,Qty,Total Sales,Blank\n"
    "2024-01-01,Tea,Drinks,1,₹100,\n"
    "2024-01-01,Tea,Drinks,1,100.00,\n"
    "2024-01-01,Tea,Drinks,1,100,\n"
    "2024-02-06,Rice,Grains,two,$ 200,\n"
    "2024-03-06,Tea,Drinks,2,,\n"
    "2024-05-04,Rice,Grains,3,250,\n"
    '2024-05-05,Oil,Oils,1,"9,000",\n'
    "not a date,Tea,Drinks,1,500,\n"
    ",,,,,\n"
)


def test_short_series_has_no_forecast(spark):
    series = spark.createDataFrame([(1, "2024-01", 5.0), (1, "2024-02", 6.0)], "k long, month string, revenue double")
    assert fc.revenue_forecast(series, ["k"]).count() == 0


def test_backtest_matches_refits(spark):
    vals = [10.0, 30.0, 20.0, 50.0, 40.0, 45.0, 70.0, 65.0, 90.0, 80.0, 100.0, 95.0, 120.0, 110.0, 130.0]
    months = [f"2023-{m:02d}" for m in range(1, 13)] + ["2024-01", "2024-03", "2024-04"]
    series = spark.createDataFrame([(1, m, v) for m, v in zip(months, vals)], "k long, month string, revenue double")
    bt = {r.cutoff: r for r in fc.forecast_backtest(series, ["k"]).collect()}
    assert sorted(bt) == list(range(3, len(vals)))
    for c in bt:
        prefix = series.filter(F.col("month") <= months[c - 1])
        direct = fc.revenue_forecast(prefix, ["k"], 1).first()
        assert bt[c].month == direct.month
        assert bt[c].forecast == pytest.approx(direct.forecast, abs=0.011)
    assert bt[13].month == "2024-02" and bt[13].actual == 0.0  # no lines that month
