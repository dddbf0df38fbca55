"""Money, duration and KPI label expressions of the fact table.

Money stays in decimals so that thresholds compare exactly (115 / 1.15 is not above 100).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeledger import schemas as S

_EPOCH = _dt.datetime(1970, 1, 1)


def ntz_literal(value: _dt.datetime) -> Column:
    """A zoneless timestamp literal that does not depend on the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def instant_literal(value: _dt.datetime) -> Column:
    """A zoned timestamp literal for a naive UTC clock value, independent of the session zone."""
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    micros = (value - _EPOCH) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def to_amount(raw_amount: Column) -> Column:
    """A double amount as DECIMAL(20,6), rounded half up; NULL for NaN."""
    return F.when(~F.isnan(raw_amount), raw_amount.cast(S.AMOUNT_TYPE))


def convert_to_usd(amount: Column, rate_to_usd: Column) -> Column:
    """Divide local units by the rate (local units per dollar), rounded half up to 6 places."""
    return F.round(amount / rate_to_usd, 6).cast(S.USD_TYPE)


def conversion_hours(created_at: Column, completed_at: Column) -> Column:
    """Signed fractional hours from creation to completion; NULL when either is missing."""
    return F.timestamp_diff("MICROSECOND", created_at, completed_at) / F.lit(3_600_000_000.0)


def net_revenue(is_refunded: Column, amount_usd: Column) -> Column:
    """Zero for a refunded sale (even without a rate), otherwise the gross dollar amount."""
    return F.when(is_refunded == 1, F.lit(0).cast(S.USD_TYPE)).otherwise(amount_usd).cast(S.USD_TYPE)


def fulfillment_category(hours: Column) -> Column:
    """'Fast' under one hour (negatives too), 'Normal' up to 24 hours, otherwise or NULL 'Delayed'."""
    return F.when(hours < 1, F.lit("Fast")).when(hours <= 24, F.lit("Normal")).otherwise(F.lit("Delayed"))


def ticket_size(amount_usd: Column) -> Column:
    """'High Value' above 100 dollars; exactly 100 and NULL are 'Low Value'."""
    return F.when(amount_usd > 100, F.lit("High Value")).otherwise(F.lit("Low Value"))


def _dates_with(history: Column, status: str) -> Column:
    return F.transform(F.filter(history, lambda e: e["status"] == status), lambda e: e["date"])


def history_created_at(history: Column) -> Column:
    """Earliest CREATED date of one history."""
    return F.array_min(_dates_with(history, "CREATED"))


def history_completed_at(history: Column) -> Column:
    """Latest COMPLETED date of one history."""
    return F.array_max(_dates_with(history, "COMPLETED"))


def history_refunded(history: Column) -> Column:
    """1 when the history holds a REFUNDED, 0 when it does not, NULL when it is empty."""
    return F.when(F.size(history) > 0, F.when(F.exists(history, lambda e: e["status"] == "REFUNDED"), 1).otherwise(0))


def history_is_active(history: Column) -> Column:
    """Some COMPLETED and no REFUNDED, in any order; false for an empty history."""
    completed = F.exists(history, lambda e: e["status"] == "COMPLETED")
    refunded = F.exists(history, lambda e: e["status"] == "REFUNDED")
    return F.coalesce(completed & ~refunded, F.lit(False))
