"""Date-text validation and calendar attributes."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.functions.dates import calendar_columns, date_status, parse_mdy


def test_date_status(spark):
    cases = [
        ("2/29/2020", "valid", dt.date(2020, 2, 29)),
        ("03/07/2022", "valid", dt.date(2022, 3, 7)),
        ("12/31/2019", "valid", dt.date(2019, 12, 31)),
        ("02/30/2023", "malformed", None),
        ("13/27/2022", "malformed", None),
        ("31/12/2021", "malformed", None),
        ("2021-03-04", "malformed", None),
        ("7/2023", "malformed", None),
        ("N/A", "malformed", None),
        (" 3/7/2022", "malformed", None),
        ("3/7/22", "malformed", None),
        ("003/7/2022", "malformed", None),
        ("", "missing", None),
        ("   ", "missing", None),
        (None, "missing", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = {r.t: (r.s, r.d) for r in df.select("t", date_status("t").alias("s"),
                                              parse_mdy("t").alias("d")).collect()}
    for text, status, parsed in cases:
        assert got[text] == (status, parsed), text


def test_calendar_boundary_dates(spark):
    expected = {
        "2019-09-26": (4, 39, "2019-09-23", 2019, "Not Month End", "2018-09-26"),
        "2019-12-30": (1, 1, "2019-12-30", 2019, "Not Month End", "2018-12-30"),
        "2020-02-28": (5, 9, "2020-02-24", 2020, "Not Month End", "2019-02-28"),
        "2020-02-29": (6, 9, "2020-02-24", 2020, "Month End", "2019-03-01"),
        "2020-03-01": (7, 9, "2020-02-24", 2020, "Not Month End", "2019-03-01"),
        "2021-01-03": (7, 53, "2020-12-28", 2021, "Not Month End", "2020-01-03"),
        "2021-02-28": (7, 8, "2021-02-22", 2021, "Month End", "2020-02-28"),
    }
    df = spark.createDataFrame([(k,) for k in expected], "s string").select(
        F.to_date("s").alias("d"))
    cal = df.select(*calendar_columns("d", F.lit(dt.date(2019, 9, 26))))
    for r in cal.collect():
        key = r.Full_date.isoformat()
        got = (r.Day_of_week, r.Week_num_in_year, r.Week_begin_date.isoformat(), r.Year_,
               r.Month_end_flag, r.Same_day_year_ago.isoformat())
        assert got == expected[key], key
        assert r.Date_key == int(key.replace("-", ""))
        assert r.Day_abbrev == r.Day_name[:3] and r.Month_abbrev == r.Month_name[:3]
