"""Expiry arithmetic and expiry-label parsing as Column expressions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.dates import utc_date

# Runs of white space at either end, Unicode-aware, anchored with \z so a
# trailing newline is not left behind.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
_DAY_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_FORM = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def effective_expiry(expiry_date: Column, opened_at: Column, shelf_life_days: Column) -> Column:
    """The printed expiry, brought forward to the UTC opening day plus the shelf life.

    ``least`` skips NULLs, so an unopened lot or one without a shelf life keeps
    its printed date.
    """
    return F.least(expiry_date, F.date_add(utc_date(opened_at), shelf_life_days))


def trim_label(label: Column) -> Column:
    return F.regexp_replace(label, _EDGE_SPACE, "")


def parse_expiry_label(label: Column) -> tuple[Column, Column]:
    """(expiry_date, expiry_precision) for a typed or printed label; NULLs when invalid.

    ``YYYY-MM-DD`` must be a real calendar day; ``YYYY-MM`` means the last day of
    that month. Years below 100 are refused in both forms. Digits must be ASCII.
    """
    text = trim_label(label)
    year_ok = F.coalesce(F.substring(text, 1, 4).try_cast("int") >= F.lit(100), F.lit(False))
    day_form = text.rlike(_DAY_FORM) & year_ok
    month_form = text.rlike(_MONTH_FORM) & year_ok
    day_value = F.try_to_date(F.when(day_form, text), "yyyy-MM-dd")
    month_value = F.last_day(F.try_to_date(F.when(month_form, F.concat(text, F.lit("-01"))), "yyyy-MM-dd"))
    expiry = F.coalesce(day_value, month_value)
    precision = (F.when(day_value.isNotNull(), F.lit("day"))
                 .when(month_value.isNotNull(), F.lit("month")))
    return expiry, precision
