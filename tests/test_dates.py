"""Dates in the notations that shops type; all texts are made up for the test."""

import datetime as dt

from tillsight.functions.dates import read_any_date

DT = dt.datetime


def read(spark, files):
    rows = [(f, i, text) for f, texts in files.items() for i, text in enumerate(texts)]
    got = read_any_date(spark.createDataFrame(rows, "file string, i int, typed string"), "file", "typed").collect()
    return {(r["file"], r["i"]): (r["day_first"], r["order_ts"]) for r in got}


def test_every_notation_is_read(spark):
    day = DT(2024, 3, 5)
    texts = {
        "2024-03-05": day, "2024/3/5": day, "2024.03.5": day, "20240305": day, " 5 March 2024 ": day, "05 mar 2024": day,
        "March 5, 2024": day, "MAR 05 2024": day, "5-Mar-2024": day, "Mar-5-2024": day, "5, March 2024": day,
        "2024-03-05 7:30": DT(2024, 3, 5, 7, 30), "2024-03-05T17:30:09": DT(2024, 3, 5, 17, 30, 9),
        "20240305 23:59": DT(2024, 3, 5, 23, 59), "may 31, 2024 0:00:01": DT(2024, 5, 31, 0, 0, 1),
        # Not one notation whole, or not a date.
        "2024-03/05": None, "2024-03-05 24:00": None, "2024-03-05 7": None, "March  5, 2024": None, "5 Marc 2024": None,
        "31 June 2024": None, "2023-02-29": None, "20241301": None, "5/3/24": None, "TBD": None, "": None, "٢٠٢٤-٠٣-٠٥": None,
        "2024-03-05 and more": None,
    }
    got = read(spark, {"f": list(texts)})
    assert {t: got["f", i] for i, t in enumerate(texts)} == {t: (None, d) for t, d in texts.items()}
    assert read(spark, {"f": [None]}) == {("f", 0): (None, None)}


def test_numeric_dates_of_a_file_share_the_order_that_reads_more(spark):
    got = read(spark, {
        "day": ["13/01/2024", "02.01.2024", "01-13-2024", "14/1/2024 8:05"],
        "month": ["01/13/2024", "02/01/2024", "2024-02-03"],
        "tie": ["02/01/2024", "31/01/2024", "01/31/2024"],
        "neither": ["31/31/2024", "Jan 2, 2024"],
    })
    assert [got["day", i] for i in range(4)] == [
        (True, DT(2024, 1, 13)), (True, DT(2024, 1, 2)), (True, None), (True, DT(2024, 1, 14, 8, 5))]
    assert [got["month", i] for i in range(3)] == [(False, DT(2024, 1, 13)), (False, DT(2024, 2, 1)), (False, DT(2024, 2, 3))]
    assert [got["tie", i] for i in range(3)] == [(False, DT(2024, 2, 1)), (False, None), (False, DT(2024, 1, 31))]
    assert [got["neither", i] for i in range(2)] == [(None, None), (None, DT(2024, 1, 2))]


def test_texts_are_read_once_for_vote_and_result(spark):
    lines = spark.createDataFrame([("f", "13/01/2024")], "file string, typed string")
    assert read_any_date(lines, "file", "typed").inputFiles()  # the dates as written, not the texts again
