"""Day calendar with calendar and fiscal attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_DAY = "2015-12-01"
YEARS_AHEAD = 40


def calendar(events: DataFrame) -> DataFrame:
    """One row per day, from FIRST_DAY until YEARS_AHEAD years after the latest load of ``events``.

    Weeks start on Sunday. The fiscal year starts on 1 February and is named for the year it ends in."""
    end = events.agg(F.max(F.col("uploaded_at").cast("date")).alias("latest"))
    days = end.select(F.explode(F.sequence(F.lit(FIRST_DAY).cast("date"),
                                           F.date_sub(F.add_months("latest", 12 * YEARS_AHEAD), 1))).alias("date_day"))
    d = F.col("date_day")
    month, quarter, year = (F.trunc(d, unit) for unit in ("month", "quarter", "year"))
    week = F.date_sub(d, F.dayofweek(d) - 1)
    shifted = F.add_months(month, 11)  # the fiscal year's months as those of a calendar year
    fiscal_year, fiscal_month = F.year(shifted), F.month(shifted)
    fiscal_quarter = F.ceil(fiscal_month / 3).cast("int")
    fiscal_start = F.make_date(fiscal_year - 1, F.lit(2), F.lit(1))
    quarter_start = F.add_months(fiscal_start, (fiscal_quarter - 1) * 3)
    short_year = F.concat(F.lit("FY"), F.lpad((fiscal_year % 100).cast("string"), 2, "0"))

    def mondays(day):
        """Mondays up to a day since a fixed one."""
        return F.floor(F.date_diff(day, F.lit("1970-01-05").cast("date")) / 7)

    def number(day, start):
        return F.date_diff(day, start) + 1

    def named(first, unit: str, value):
        return F.concat(first.cast("string"), F.lit(unit), value.cast("string"))

    columns = {
        "date_day": d,
        "day_name": F.date_format(d, "EEE"),
        "day_of_week": F.dayofweek(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_quarter": number(d, quarter),
        "day_of_year": F.dayofyear(d),
        "week_of_year": F.weekofyear(F.date_add(week, 1)),
        "month_actual": F.month(d),
        "quarter_actual": F.quarter(d),
        "year_actual": F.year(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter_name": named(F.year(d), "-Q", F.quarter(d)),
        "days_in_month_count": F.dayofmonth(F.last_day(d)),
        "first_day_of_week": week,
        "last_day_of_week": F.date_add(week, 6),
        "first_day_of_month": month,
        "last_day_of_month": F.last_day(d),
        "first_day_of_quarter": quarter,
        "last_day_of_quarter": F.date_sub(F.add_months(quarter, 3), 1),
        "first_day_of_year": year,
        "last_day_of_year": F.date_sub(F.add_months(year, 12), 1),
        "fiscal_year": fiscal_year,
        "fiscal_quarter": fiscal_quarter,
        "fiscal_quarter_name": named(fiscal_year, "-Q", fiscal_quarter),
        "fiscal_quarter_name_fy": named(short_year, "-Q", fiscal_quarter),
        "fiscal_month_name": named(fiscal_year, "-", F.date_format(d, "MMM")),
        "fiscal_month_name_fy": named(short_year, "-", F.date_format(d, "MMM")),
        "month_of_fiscal_year": fiscal_month,
        "week_of_fiscal_year": (1 + mondays(d) - mondays(fiscal_start)).cast("int"),
        "day_of_fiscal_quarter": number(d, quarter_start),
        "day_of_fiscal_year": number(d, fiscal_start),
        "first_day_of_fiscal_quarter": quarter_start,
        "last_day_of_fiscal_quarter": F.date_sub(F.add_months(quarter_start, 3), 1),
        "first_day_of_fiscal_year": fiscal_start,
        "last_day_of_fiscal_year": F.date_sub(F.add_months(fiscal_start, 12), 1),
    }
    return days.select(*[value.alias(name) for name, value in columns.items()])
