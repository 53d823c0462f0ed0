"""On-time flight jobs over comma-separated lines.

Lines holding the header marker anywhere are dropped before parsing.  A line is
usable when field 1 (month) and field 2 (day of week) are integers; there is no
range check.  The other fields are optional: integers become null when not
integers ('NA', ' 5'), codes are kept as written and are null when missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.core import where_derived
from recordflow.functions.numbers import int32_or_null
from recordflow.operators.ordering import bucket_layout, calendar_slot, slot_bucket
from recordflow.sources.lines import field, split_fields
from recordflow.sources.tables import LINE_KEY, distinct_copies

HEADER_MARKER = "AIRPORTCODE"
# Zero-based positions of the flight fields in a line.
FLIGHT_FIELDS = {
    "year": 0, "month": 1, "day_of_week": 2, "day_of_month": 3,
    "arr_delay": 4, "dep_delay": 5, "origin": 6, "dest": 7, "carrier": 8,
}
INT_FIELDS = ("year", "month", "day_of_week", "day_of_month", "arr_delay", "dep_delay")
FLIGHT_COLUMNS = tuple(FLIGHT_FIELDS)


def drop_header_lines(lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Drops every line holding ``marker`` anywhere (case-sensitive)."""
    return lines.where(~F.col("line").contains(marker))


def parsed_flights(lines: DataFrame, positions: dict[str, int] = FLIGHT_FIELDS) -> DataFrame:
    """Non-header lines with one struct ``_p``: typed fields and the reason the line is
    unusable (null when usable)."""
    f = split_fields(F.col("line"), ",", drop_trailing_empty=False)
    cols = {}
    for name, i in positions.items():
        raw = field(f, i)
        cols[name] = int32_or_null(raw) if name in INT_FIELDS else raw
    reason = (F.when(cols["month"].isNull(), "bad_month")
              .when(cols["day_of_week"].isNull(), "bad_day_of_week"))
    parsed = F.struct(*[c.alias(n) for n, c in cols.items()], reason.alias("reason"))
    return drop_header_lines(lines).select("file_name", "byte_offset", "line",
                                           parsed.alias("_p"))


def flight_keys(lines: DataFrame) -> DataFrame:
    """Month and day of week of every usable, non-header line."""
    return parse_flights(lines).select("file_name", "byte_offset", "month", "day_of_week")


def valid_flight_rows(lines: DataFrame) -> DataFrame:
    """Typed flights of usable lines, copies not yet removed."""
    return where_derived(parsed_flights(lines), "_p", F.col("_p.reason").isNull(),
                         ["file_name", "byte_offset"]).drop("reason")


def parse_flights(lines: DataFrame) -> DataFrame:
    """Typed flights of usable lines, copies of a line counted once."""
    return distinct_copies(valid_flight_rows(lines), *FLIGHT_COLUMNS)


def flight_errors(lines: DataFrame) -> DataFrame:
    """Non-header lines without a usable month or day of week, with the reason."""
    bad = where_derived(parsed_flights(lines), "_p", F.col("_p.reason").isNotNull(),
                        ["file_name", "byte_offset", "line"])
    return distinct_copies(bad, "line", "reason")


# Columns of the validated flight layer.
VALIDATED_FLIGHTS_SCHEMA = (
    "file_name string, byte_offset long, line string, reason string, year int, month int, "
    "day_of_week int, day_of_month int, arr_delay int, dep_delay int, origin string, "
    "dest string, carrier string, valid boolean")


def validated_flights(lines: DataFrame) -> DataFrame:
    """Every non-header line once: typed when usable, with its reason when not.

    Written once, it is both the parsed flights and the quarantine.
    """
    ok = F.col("_p.reason").isNull()
    typed = parsed_flights(lines).select(
        "file_name", "byte_offset", ok.alias("valid"), F.when(~ok, F.col("line")).alias("line"),
        F.col("_p.reason").alias("reason"), *[F.col(f"_p.{c}").alias(c) for c in FLIGHT_COLUMNS])
    return distinct_copies(typed, "valid", "line", "reason", *FLIGHT_COLUMNS)


def calendar_order():
    """Month ascending, then day of week descending, then the source position.

    The source position makes the order total, so a hot (month, day) value is split
    over several range partitions rather than sorted by one task.
    """
    return [F.col("month").asc(), F.col("day_of_week").desc(),
            *[F.col(c).asc() for c in LINE_KEY]]


def flights_per_slot(flights: DataFrame) -> DataFrame:
    return flights.groupBy("month", "day_of_week").agg(F.count(F.lit(1)).alias("n_flights"))


def with_calendar_bucket(flights: DataFrame, files: int, key_range: int = 84) -> DataFrame:
    """Adds ``slot`` (calendar place of month and day) and ``bucket`` (its output file).

    A place beyond the range of an int is stored as the nearest int.
    """
    slot = calendar_slot(F.col("month"), F.col("day_of_week"))
    stored = F.least(F.greatest(slot, F.lit(-2 ** 31)), F.lit(2 ** 31 - 1)).cast("int")
    return flights.withColumn("bucket", slot_bucket(slot, files, key_range)).withColumn(
        "slot", stored).select(*flights.columns, "slot", "bucket")


def delays_by_origin(flights: DataFrame) -> DataFrame:
    """Per origin airport: flights, cancellations (no departure delay) and mean delays.

    Hubs that dominate the traffic are reduced by the partial aggregate before the
    shuffle.  Means ignore flights without the delay.
    """
    return flights.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(F.col("dep_delay").isNull(), 1)).alias("n_cancelled"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        F.avg("dep_delay").alias("avg_dep_delay"))


def flight_origins(flights: DataFrame) -> DataFrame:
    """The origin code alone, once per flight, in calendar order."""
    return flights.orderBy(*calendar_order()).select("origin")


def calendar_layout(flights: DataFrame, files: int, key_range: int = 84) -> DataFrame:
    """Flights laid out so that partition ``b`` holds calendar bucket ``b``, sorted.

    Writing the result gives one file per non-empty bucket, named in bucket order.  ``flights``
    hold copies of a line once, so the task of a bucket only sorts.
    """
    return bucket_layout(with_calendar_bucket(flights, files, key_range), "bucket", files,
                         calendar_order())
