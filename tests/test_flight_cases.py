"""Flight parsing, calendar order and layout buckets on hand-made lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordflow.plans import flights
from tests.lines import line_table

LINES = ["YEAR,MONTH,DOW,DAY,ARR,DEP,AIRPORTCODE,DEST,CARRIER", "2008,10,1,6,5,0,SEA,SFO,AS",
         "2008,2,3,6,-4,2,JFK,LAX,AA", "2008,1,1,7,12,9,ORD,DEN,UA", "2008,2,7,3,0,0,ATL,MIA,DL",
         "2008,1,7,6,30,25,BOS,DCA,B6", "2008,3,2,4,1,1,AIRPORTCODE,PHX,WN", "2008,12,1",
         "", "2008,Sep,1", "2008,5,x", "2008,6,8,1,NA, 5,AAA,,ZZ"]


def test_parse_and_errors(spark):
    lines = line_table(spark, LINES)
    parsed = {r.origin: r for r in flights.parse_flights(lines).collect()}
    assert set(parsed) == {"SEA", "JFK", "ORD", "ATL", "BOS", None, "AAA"}
    odd = parsed["AAA"]
    assert (odd.day_of_week, odd.arr_delay, odd.dep_delay, odd.dest, odd.carrier) == (
        8, None, None, "", "ZZ")
    errors = {r.line: r.reason for r in flights.flight_errors(lines).collect()}
    assert errors == {"": "bad_month", "2008,Sep,1": "bad_month", "2008,5,x": "bad_day_of_week"}


def test_calendar_order_and_buckets(spark):
    lines = line_table(spark, LINES[:8])
    ordered = flights.parse_flights(lines).orderBy(*flights.calendar_order())
    with_bucket = flights.with_calendar_bucket(ordered, 4).select(
        "month", "day_of_week", "origin", "slot", "bucket")
    assert [tuple(r) for r in with_bucket.collect()] == [
        (1, 7, "BOS", 0, 0), (1, 1, "ORD", 6, 0), (2, 7, "ATL", 7, 0), (2, 3, "JFK", 11, 0),
        (10, 1, "SEA", 69, 3), (12, 1, None, 83, 3)]


def test_slot_counts(spark):
    lines = line_table(spark, LINES)
    counts = {(r.month, r.day_of_week): r.n_flights
              for r in flights.flights_per_slot(flights.parse_flights(lines)).collect()}
    assert counts[(2, 3)] == 1 and counts[(6, 8)] == 1 and sum(counts.values()) == 7
    assert flights.parse_flights(lines).where(F.col("month") == 12).count() == 1
