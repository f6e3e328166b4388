"""tillsight: sales-dashboard analytics for many shops at once, as Spark DataFrame jobs.

Raw till exports and uploaded spreadsheets are staged, cleaned per shop (dates, money,
median fill, outlier fence, duplicates) and turned into KPI cards, monthly and weekday
trends, product and category rankings, trend-plus-season forecasts and JSON business
snapshots for a hosted language model. Every aggregating operator takes a ``by`` list,
so one job serves every shop, store or zone.
"""

__version__ = "0.1.0"
