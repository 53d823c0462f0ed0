"""Strict dates in text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(text: Column) -> Column:
    """The date that a text written yyyy-MM-dd names, null for any other text."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
