"""Quarantine routing, replay and JSON export on small built rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from contrail.operators.fact import fact_flight_build
from contrail.plans.checks import json_lines, quarantine_replay, quarantine_routing, quarantine_routing_report
from contrail.plans.upkeep import replay_quarantine
from contrail.schemas import FACT_COLUMNS, STAGED_COLUMNS


def staged_row(**values):
    row = {c: None for c in STAGED_COLUMNS}
    row.update(Year="2004", FlightDate="2004-02-10", DOT_ID_Reporting_Airline="20117", Flight_Number_Reporting_Airline="1",
               OriginAirportID="10001", DestAirportID="10002", CRSDepTime="0900", Tail_Number="N1",
               Cancelled="0.00", Diverted="0.00", ArrDelay="5.00", SourceFile="otp_2004_02.part-00000.csv")
    row.update(values)
    return row


def frame(spark, rows):
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(c, StringType()) for c in STAGED_COLUMNS])
    return spark.createDataFrame([[r[c] for c in STAGED_COLUMNS] for r in rows], schema)


def test_each_row_gets_its_first_failing_reason(spark):
    # Made-up dirty rows, one per rule, plus a clean row that must not appear.
    rows = [
        staged_row(Year="Year"),
        staged_row(Year="12 rows selected"),
        staged_row(FlightDate="2004/02/11", Flight_Number_Reporting_Airline="2"),
        staged_row(FlightDate="2004-01-31", Flight_Number_Reporting_Airline="3"),
        staged_row(Flight_Number_Reporting_Airline="4"),
        staged_row(Flight_Number_Reporting_Airline="4", DestAirportID="10003"),
        staged_row(Flight_Number_Reporting_Airline="5", Tail_Number="unknow "),
        staged_row(Flight_Number_Reporting_Airline="6", ArrDelay="abc"),
        staged_row(Flight_Number_Reporting_Airline="7"),
    ]
    out = quarantine_routing(frame(spark, rows)).collect()
    got = sorted((r["FailedRule"], r["InFact"]) for r in out)
    assert got == sorted([
        ("not a data row", False), ("not a data row", False), ("unparseable FlightDate", False),
        ("outside file month", False), ("duplicate key", False), ("duplicate key", False),
        ("unknown tail", True), ("unparseable measure", True),
    ])
    payload = json.loads(next(r["RowData"] for r in out if r["FailedRule"] == "unknown tail"))
    assert payload["Tail_Number"] == "unknow " and "CarrierDelay" not in payload


def test_replay_repairs_dates_and_skips_flights_already_loaded(spark):
    rows = [
        staged_row(FlightDate="2004/02/11", Flight_Number_Reporting_Airline="2"),
        staged_row(FlightDate="2004/02/31", Flight_Number_Reporting_Airline="8"),
        staged_row(FlightDate="2004-01-31", Flight_Number_Reporting_Airline="3"),
        staged_row(FlightDate="2004-01-30", Flight_Number_Reporting_Airline="9"),
    ]
    staged = frame(spark, rows)
    q = quarantine_routing(staged)
    already = fact_flight_build(frame(spark, [staged_row(FlightDate="2004-01-30", Flight_Number_Reporting_Airline="9")]))
    out = quarantine_replay(q, already).collect()
    got = sorted((str(r["FlightDate"]), r["FlightMonth"], r["FailedRule"]) for r in out)
    assert got == [("2004-01-31", 200401, "outside file month"), ("2004-02-11", 200402, "unparseable FlightDate")]
    replayed = fact_flight_build(frame(spark, rows[:1] + rows[2:3]).withColumn(
        "FlightDate", F.regexp_replace("FlightDate", "/", "-")))
    again = quarantine_replay(q, already.unionByName(replayed)).collect()
    assert again == []


def test_json_lines_round_trip(spark, sf0001):
    from contrail.sources.tables import read_table

    fact = fact_flight_build(read_table(spark, sf0001, "ontime_rows"))
    lines = json_lines(fact)
    parsed = lines.select(F.from_json("Json", fact.schema).alias("r")).select("r.*")
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, fact.select(*FACT_COLUMNS).collect()))
    assert lines.where(F.col("Json").contains(":null")).count() == 0


def test_replay_takes_one_of_equal_rows_and_keeps_the_others(spark, tmp_path):
    late = staged_row(FlightDate="2004-01-31", Flight_Number_Reporting_Airline="3")
    quarantine_routing(frame(spark, [late] * 3)).write.parquet(str(tmp_path / "quarantine"))
    for replayed, left in ((1, 2), (0, 2)):
        assert replay_quarantine(spark, "", str(tmp_path)).count() == replayed
        assert spark.read.parquet(str(tmp_path / "quarantine")).count() == left
        assert spark.read.parquet(str(tmp_path / "fact_flight")).count() == 1


def test_routing_job_writes_what_may_load_to_the_fact(spark, tmp_path):
    rows = [staged_row(), staged_row(Flight_Number_Reporting_Airline="5", Tail_Number="UNKNOW"), staged_row(Year="Year"),
            *[staged_row(Flight_Number_Reporting_Airline="6")] * 2]
    frame(spark, rows).write.parquet(str(tmp_path / "ontime_rows.parquet"))
    assert quarantine_routing_report(spark, str(tmp_path), str(tmp_path / "warehouse")).count() == 4
    assert sorted(r.FlightNumber for r in spark.read.parquet(str(tmp_path / "warehouse" / "fact_flight")).collect()) == [1, 5]
