"""Runnable flight jobs over a folder holding the ``flight_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.graph import fewest_steps
from recordflow.operators.ordering import sort_mixed
from recordflow.plans import delays
from recordflow.plans import flights as plan
from recordflow.session import new_output_dir
from recordflow.sinks.files import positions_in_name_order, read_parquet_indexed
from recordflow.sources.tables import read_table

FLIGHTS = "flight_lines"


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.parse_flights(read_table(spark, tables_dir, FLIGHTS))


def parse_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flights of usable, non-header lines."""
    return _flights(spark, tables_dir)


def flight_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-header lines without a usable month or day of week."""
    return plan.flight_errors(read_table(spark, tables_dir, FLIGHTS))


def flights_per_calendar_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per (month, day of week)."""
    return plan.flights_per_slot(_flights(spark, tables_dir))


def flight_delays_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, cancellations and mean arrival and departure delays per origin."""
    return plan.delays_by_origin(_flights(spark, tables_dir))


def predict_arrival_delay(spark: SparkSession, tables_dir: str, out: str | None = None
                          ) -> DataFrame:
    """How late flights after the 20th of a month arrive, as expected when they depart.

    The expectation is learned from the flights of the first 20 days and kept under ``out``.
    """
    out = out or new_output_dir(spark, "arrival_delays")
    _flights(spark, tables_dir).write.parquet(f"{out}/flights")
    flights = spark.read.parquet(f"{out}/flights")
    delays.fit(spark, flights.where(F.col("day_of_month").between(1, 20)), f"{out}/model")
    return delays.predict(spark, flights.where("day_of_month > 20"), f"{out}/model",
                          ["file_name", "byte_offset", "arr_delay"])


def carrier_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airports that each carrier connects, and the fewest flights between them."""
    named = _flights(spark, tables_dir).where("origin <> '' AND dest <> '' AND carrier <> ''")
    return fewest_steps(spark, named, "carrier", "origin", "dest", "n_flights")


def _write_sorted(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Parse once into a validated layer (its invalid part is the quarantine), sort the
    usable flights into a new folder, and read them back with positions."""
    layer = f"{out}/validated"
    plan.validated_flights(read_table(spark, tables_dir, FLIGHTS)).write.parquet(layer)
    flights = (spark.read.schema(plan.VALIDATED_FLIGHTS_SCHEMA).parquet(layer)
               .where(F.col("valid")).select("file_name", "byte_offset", *plan.FLIGHT_COLUMNS))
    sort_mixed(flights, plan.calendar_order()).write.parquet(f"{out}/flights")
    return positions_in_name_order(read_parquet_indexed(spark, f"{out}/flights"))


def flight_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Lines without a usable month or day of week left by ``flights_by_calendar`` in ``out``."""
    return (spark.read.schema(plan.VALIDATED_FLIGHTS_SCHEMA).parquet(f"{out}/validated")
            .where(~F.col("valid")).select("file_name", "byte_offset", "line", "reason"))


def flights_by_calendar(spark: SparkSession, tables_dir: str, out: str | None = None
                        ) -> DataFrame:
    """All flights in calendar order, written to a new folder and read back with positions."""
    out = out or new_output_dir(spark, "flights_by_calendar")
    back = _write_sorted(spark, tables_dir, out)
    return back.select("file_name", "byte_offset", *plan.FLIGHT_COLUMNS, "position")


def flight_origins_by_calendar(spark: SparkSession, tables_dir: str, out: str | None = None
                               ) -> DataFrame:
    """Origin codes as text lines in calendar order (one per flight).

    The sorted flights are written first.  Each of their files then gives one text file of the
    same number, so both outputs share one order and flights are sorted once.
    """
    out = out or new_output_dir(spark, "flight_origins")
    back = _write_sorted(spark, tables_dir, out)
    number = F.regexp_extract("out_file", r"^part-([0-9]+)", 1).cast("int")
    files = back.agg(F.max(number)).first()[0] or 0
    (back.repartitionById(files + 1, number).sortWithinPartitions("out_file", "line_no")
     .select(F.coalesce("origin", F.lit("")).alias("value")).write.text(f"{out}/origins"))
    return back.select("file_name", "byte_offset", "origin", "position")


def flight_calendar_layout(spark: SparkSession, tables_dir: str, files: int = 4,
                           out: str | None = None) -> DataFrame:
    """Flights spread over ``files`` ordered files by calendar slot, sorted within each.

    File ``b`` holds bucket ``b``; reading the files in name order gives calendar order.
    """
    out = out or new_output_dir(spark, "flight_layout")
    plan.calendar_layout(_flights(spark, tables_dir), files).write.parquet(out)
    back = read_parquet_indexed(spark, out)
    return back.select("file_name", "byte_offset", "month", "day_of_week", "slot", "bucket",
                       F.col("line_no").alias("position"))
