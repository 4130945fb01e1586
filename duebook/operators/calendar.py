"""Business days: every Monday to Friday that is not a holiday."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import (
    is_weekend,
    quarter_start,
    skip_weekend,
    weekday_ordinal,
)
from duebook.functions.payments import EXTENDED_TERM, STANDARD_TERM


class BusinessCalendar:
    """Business-day arithmetic over a holiday list. Null and duplicate holidays are ignored.

    Weekends are handled by arithmetic, so the calendar covers any date. Holidays are looked up in
    tables with at most one row per day between the first holiday and the last. That bound is
    independent of sales volume, so the tables are safe to broadcast.
    """

    def __init__(self, holidays: DataFrame) -> None:
        self._holidays = holidays.select("holiday_date")

    @cached_property
    def closed_weekdays(self) -> DataFrame:
        """One row per ``holiday_date`` that falls on a weekday.

        ``holiday_no`` numbers them in date order, ``next_holiday`` is the one that follows, and
        ``reopens_on`` is the next business day, skipping any consecutive holidays.
        """
        days = self._holidays.where(~is_weekend("holiday_date")).agg(
            F.sort_array(F.collect_set("holiday_date")).alias("days")
        )
        numbered = days.select(
            "days", F.posexplode("days").alias("index", "holiday_date")
        ).select(
            "holiday_date",
            (F.col("index") + 1).alias("holiday_no"),
            F.get("days", F.col("index") + 1).alias("next_holiday"),
        )
        # Gaps and islands: the difference is constant across consecutive weekday holidays.
        run_window = Window.partitionBy(
            weekday_ordinal("holiday_date") - F.col("holiday_no")
        )
        day_after_run = F.date_add(F.max("holiday_date").over(run_window), 1)
        return numbered.withColumn("reopens_on", day_after_run).withColumn(
            "reopens_on", skip_weekend("reopens_on")
        )

    @cached_property
    def _reopenings(self) -> DataFrame:
        lookup = self.closed_weekdays.select("holiday_date", "reopens_on")
        return F.broadcast(lookup.toDF("_closed_on", "_reopens_on"))

    def with_business_day(
        self, df: DataFrame, output_col: str, day: Column
    ) -> DataFrame:
        """Set ``output_col`` to the first business day on or after ``day``."""
        return (
            df.withColumn("_weekday", skip_weekend(day))
            .join(self._reopenings, F.col("_weekday") == F.col("_closed_on"), "left")
            .withColumn(output_col, F.coalesce("_reopens_on", "_weekday"))
            .drop("_weekday", "_closed_on", "_reopens_on")
        )

    def with_business_day_number(
        self, df: DataFrame, output_col: str, day: Column
    ) -> DataFrame:
        """Set ``output_col`` to an ordinal that increases by one on each business day.

        The difference between two ordinals counts the business days after the first day, up to
        and including the second.
        """
        range_end = F.coalesce(F.date_sub("next_holiday", 1), "holiday_date")
        holiday_counts = self.closed_weekdays.select(
            F.explode(F.sequence("holiday_date", range_end)).alias("_day"),
            F.col("holiday_no").alias("_holidays_passed"),
        )
        last_holiday = self.closed_weekdays.agg(F.max("holiday_date")).scalar()
        return (
            df.withColumn("_lookup_day", F.least(day, last_holiday))
            .join(
                F.broadcast(holiday_counts),
                F.col("_lookup_day") == F.col("_day"),
                "left",
            )
            .withColumn(
                output_col,
                weekday_ordinal(day) - F.coalesce("_holidays_passed", F.lit(0)),
            )
            .drop("_lookup_day", "_day", "_holidays_passed")
        )

    def with_holiday_flag(
        self, df: DataFrame, output_col: str, day: Column
    ) -> DataFrame:
        """Set ``output_col`` to whether ``day`` is a holiday, including weekend holidays."""
        holiday_dates = self._holidays.select(
            F.col("holiday_date").alias("_holiday")
        ).distinct()
        return (
            df.join(F.broadcast(holiday_dates), day == F.col("_holiday"), "left")
            .withColumn(output_col, F.col("_holiday").isNotNull())
            .drop("_holiday")
        )


def nominal_date(term: Column | str | int = "term_days") -> Column:
    """Return the order date plus the term, unadjusted for weekends and holidays."""
    return F.date_add("order_date", term)


def with_weekend_due_dates(orders: DataFrame) -> DataFrame:
    """Add ``nominal_date``, and ``weekend_due_date``, which skips weekends but not holidays."""
    return orders.withColumns(
        {
            "nominal_date": nominal_date(),
            "weekend_due_date": skip_weekend(nominal_date()),
        }
    )


def with_business_due_dates(orders: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Set ``due_date`` to the nominal date rolled forward to a business day; null if no term."""
    return calendar.with_business_day(orders, "due_date", nominal_date())


def explode_terms(orders: DataFrame) -> DataFrame:
    """Return two rows per order, with ``term_days`` set to the standard and the extended term."""
    return orders.withColumn(
        "term_days", F.explode(F.lit([STANDARD_TERM, EXTENDED_TERM]))
    )


def business_calendar(orders: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Build a date dimension from the first order date through the last plus the extended term."""
    date_range = orders.agg(
        F.min("order_date").alias("first"),
        F.max(nominal_date(EXTENDED_TERM)).alias("last"),
    )
    day = F.col("calendar_date")
    days = date_range.select(
        F.explode(F.sequence("first", "last")).alias("calendar_date")
    )
    days = calendar.with_holiday_flag(days, "is_holiday", day)
    return calendar.with_business_day(days, "next_business_day", day).select(
        day,
        is_weekend(day).alias("is_weekend"),
        "is_holiday",
        "next_business_day",
        quarter_start(day).alias("quarter_start"),
    )
