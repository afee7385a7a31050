"""Dates are read and told in UTC, whatever the session's time zone."""

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import parse_utc_timestamp, utc_date, utc_month_text, utc_year

# Made-up order dates: accepted forms, then text that is no date.
DATES = {
    "2024-12-31": "2024-12-31 00:00:00",
    "2024-01-01 23:59:59": "2024-01-01 23:59:59",
    "2024-03-31T02:30:00Z": "2024-03-31 02:30:00",
    "1969-12-31 23:59:59": "1969-12-31 23:59:59",
    "1500-02-28": "1500-02-28 00:00:00",
}
NO_DATES = ["2024-02-30", "1500-02-29", "2024-01-01\n", "2024-01-01 10:00:00\n", "2024-01-01 24:00:00", " 2024-01-01", "12/31/2024", "N/A", "", None]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_dates_do_not_depend_on_the_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = spark.createDataFrame([(text,) for text in [*DATES, *NO_DATES]], "text string")
        at = parse_utc_timestamp("text")
        wall_clock = F.date_format(F.convert_timezone(None, F.lit("UTC"), at.cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss")
        found = rows.select("text", wall_clock.alias("at"), utc_year(at).alias("y"), utc_month_text(at).alias("m"), utc_date(at).cast("string").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r.text: r.at for r in found} == DATES | dict.fromkeys(NO_DATES)
    assert all((r.y, r.m, r.d) == ((int(r.at[:4]), r.at[:7], r.at[:10]) if r.at else (None, None, None)) for r in found)
