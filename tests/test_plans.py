"""Properties and physical-plan checks: keys ignore partitioning, appends are idempotent,
report plans stay in the JVM, month filters prune, and no window spans the whole fact."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from contrail.operators.fact import flight_keys
from contrail.plans import load, reports
from contrail.schemas import DIM_DATE_SCHEMA
from contrail.sources.tables import append_missing, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keys_do_not_depend_on_partitioning(spark, sf0001):
    staged = read_table(spark, sf0001, "ontime_rows")
    a = sorted(map(tuple, flight_keys(staged).collect()))
    b = sorted(map(tuple, flight_keys(staged.repartition(7, "Tail_Number")).collect()))
    assert a == b


def test_append_missing_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="dim-") + "/dim_date"
    days = spark.createDataFrame([(None,)], "x int").select(
        F.explode(F.sequence(F.lit("2004-01-01").cast("date"), F.lit("2004-01-10").cast("date"))).alias("FlightDate"))
    from contrail.operators.dimensions import calendar_attributes

    rows = calendar_attributes(days)
    append_missing(spark, rows, path, ["FlightDate"], DIM_DATE_SCHEMA)
    append_missing(spark, rows, path, ["FlightDate"], DIM_DATE_SCHEMA)
    assert spark.read.parquet(path).count() == 10


def window_nodes(df):
    """Window operators of the physical plan, with their partition columns."""
    found = []

    def walk(node):
        if node.nodeName() == "Window":
            spec = node.partitionSpec()
            found.append([spec.apply(i).toString() for i in range(spec.size())])
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().sparkPlan())
    return found


def test_report_plans_stay_in_the_jvm(spark, sf001):
    for job in (reports.on_time_arrival_report, reports.worst_performers_report, reports.next_leg_report,
                reports.delay_chain_roots_report):
        text = plan_text(job(spark, sf001))
        assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text, job.__name__


def test_leg_sequencing_never_windows_over_a_whole_tail_of_flights(spark, sf001):
    from contrail.operators import rotations as R

    legs = R.flown_legs(reports.loaded_fact(spark, sf001))
    nodes = window_nodes(R.sequence_legs(legs, checkpoint=False))
    assert nodes and all(parts for parts in nodes)
    flight_level = [p for p in nodes if any("FlightDate" in c for c in p)]
    assert flight_level and all(any("TailNumber" in c for c in p) for p in flight_level)


def test_month_filter_prunes_fact_partitions(spark, sf0001):
    staged, registry = read_table(spark, sf0001, "ontime_rows"), read_table(spark, sf0001, "carrier_registry")
    wh = tempfile.mkdtemp(prefix="wh-")
    load.load_months(spark, staged, registry, wh, [200301, 200302])
    df = load.read_warehouse_table(spark, wh, "fact_flight").where(F.col("FlightMonth") == 200302)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(FlightMonth" in text and "(FlightMonth" in text
    assert df.count() == df.where(F.col("FlightMonth") == 200302).count() > 0
