"""The calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2034, 12, 31)


def build_calendar(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Build one row per day, with ISO weeks, Sunday as day 0 and a January fiscal year start."""
    days = spark.range((last - first).days + 1, numPartitions=1).selectExpr(
        f"date_add(DATE '{first.isoformat()}', CAST(id AS int)) AS d"
    )
    return days.selectExpr(
        "d AS calendar_date",
        "year(d) * 10000 + month(d) * 100 + day(d) AS date_sk",
        "year(d) AS year_num",
        "quarter(d) AS quarter_num",
        "concat('Q', quarter(d)) AS quarter_name",
        "month(d) AS month_num",
        "date_format(d, 'MMM') AS month_short_name",
        "date_format(d, 'MMMM') AS month_long_name",
        "day(d) AS day_of_month",
        "dayofweek(d) - 1 AS day_of_week",
        "dayofyear(d) AS day_of_year",
        "weekofyear(d) AS week_of_year",
        "year(d) AS fiscal_year",
        "quarter(d) AS fiscal_quarter",
        "month(d) AS fiscal_month",
        "date_format(d, 'yyyy-MM') AS year_month",
        "format_string('%d-W%02d', extract(YEAROFWEEK FROM d), weekofyear(d)) AS year_week",
        "date_format(d, 'EEEE') AS day_name",
        "weekday(d) >= 5 AS is_weekend",
        "weekday(d) < 5 AS is_weekday",
        "trunc(d, 'month') AS first_day_of_month",
        "last_day(d) AS last_day_of_month",
        "trunc(d, 'quarter') AS first_day_of_quarter",
        "trunc(d, 'year') AS first_day_of_year",
    )


def build_covering_calendar(rows: DataFrame, column: str) -> DataFrame:
    """Build the calendar, extending the default date range to cover every date in `column`."""
    date_range = rows.selectExpr(f"min({column})", f"max({column})").first()
    bounds = [FIRST_DAY, LAST_DAY, *filter(None, date_range)]
    return build_calendar(rows.sparkSession, min(bounds), max(bounds))
