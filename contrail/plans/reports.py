"""Report and analysis jobs over a data folder.

Each job takes the Spark session and the folder holding the tables
(``ontime_rows``, ``carrier_registry``, ``airport_offsets``, ``holidays``, ...)
and returns a DataFrame.  Jobs that read "the loaded warehouse" use
:func:`loaded_warehouse`: the tables that loading every month in calendar
order leaves behind, derived in one pass from the staged rows.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import is_data_row, real_date
from contrail.operators import dimensions as dims
from contrail.operators import measures as M
from contrail.operators import network
from contrail.operators import rotations as R
from contrail.operators import stats as S
from contrail.operators.forecast import late_arrival_forecast
from contrail.operators.key_search import minimal_keys
from contrail.operators.names import name_variants
from contrail.operators.versions import fact_version_diff, flight_airport_history
from contrail.plans.warehouse import Warehouse, backfilled_warehouse, with_file_month
from contrail.sources.staged import read_staged
from contrail.sources.tables import materialize, read_table, table_state


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """The staged rows of a data folder."""
    return read_staged(spark, root)


def carrier_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "carrier_registry")


# Raw columns some reports need beside the typed fact.
RAW_EXTRAS = ["CancellationCode", "CRSDepTime", *network.DIVERSION_COLUMNS]


def loaded_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse after loading every month of the folder's staged rows.

    Derived once per session and state of the folder's tables: each table is written to the
    shared checkpoint folder when first used and read back, so the reports of a
    session scan compact typed Parquet instead of re-deriving it from raw text,
    as they would read the stored warehouse in production.
    """
    return _warehouse_of(spark, root, *(table_state(spark, root, name) for name in ("ontime_rows", "carrier_registry")))


@lru_cache(maxsize=8)
def _warehouse_of(spark: SparkSession, root: str, *state: tuple[int, int, int]) -> Warehouse:
    return backfilled_warehouse(
        staged_rows(spark, root), carrier_registry(spark, root), keep=RAW_EXTRAS,
        store=lambda df, name: materialize(df, f"warehouse-{name}"),
    )


def loaded_fact(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """The loaded fact; ``keep`` adds raw columns of each row's source record."""
    from contrail.schemas import FACT_COLUMNS

    wh = loaded_warehouse(spark, root)
    if not keep:
        return wh.fact
    missing = [k for k in keep if k not in RAW_EXTRAS]
    if missing:
        raise ValueError(f"raw columns not kept beside the fact: {missing}")
    return wh.fact_rows.select(*FACT_COLUMNS, *keep)


def star(spark: SparkSession, root: str, airports: bool = False) -> DataFrame:
    """Fact rows with their date and carrier attributes, and airport codes when asked.

    Measures use only the carrier's code and name, which the fleet refresh never
    changes, so the carriers before the refresh serve.  The airport dimension is
    joined only for jobs that show airport codes.
    """
    wh = loaded_warehouse(spark, root)
    cols = ["FlightKey", "FlightDate", "CarrierID", "OriginAirportID", "DestAirportID", "TailNumber",
            "DepDelay", "ArrDelay", "Cancelled", "Diverted", *R.CAUSES.values()]
    if airports:
        return M.flight_star(wh.fact, wh.dim_date, wh.carrier_members, wh.dim_airport, None, cols)
    return M.flight_star(wh.fact, wh.dim_date, wh.carrier_members, None, None, cols)


# ---------------------------------------------------------------- star and measures


def flight_star_report(spark: SparkSession, root: str) -> DataFrame:
    wh = loaded_warehouse(spark, root)
    return M.flight_star(wh.fact, wh.dim_date, wh.dim_carrier, wh.dim_airport, wh.dim_airframe)


def flight_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return M.flight_count(star(spark, root), ["Yr", "Mnth", "CarrierID"])


def flights_yoy_report(spark: SparkSession, root: str) -> DataFrame:
    return M.flights_yoy(star(spark, root))


def on_time_departure_report(spark: SparkSession, root: str) -> DataFrame:
    return M.on_time_departure(star(spark, root))


def on_time_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return M.on_time_arrival(star(spark, root))


def cancellations_report(spark: SparkSession, root: str) -> DataFrame:
    return M.cancellations(star(spark, root))


def diversions_report(spark: SparkSession, root: str) -> DataFrame:
    return M.diversions(star(spark, root))


def all_carriers_cancelled_report(spark: SparkSession, root: str) -> DataFrame:
    return M.all_carriers_cancelled(star(spark, root))


def kpi_cards_report(spark: SparkSession, root: str) -> DataFrame:
    return M.kpi_cards(star(spark, root))


def worst_performers_report(spark: SparkSession, root: str) -> DataFrame:
    """The headline ranking: the ten origin airports with the worst on-time arrival share."""
    return M.worst_performers(loaded_fact(spark, root), airports=loaded_warehouse(spark, root).dim_airport)


def focus_vs_baseline_report(spark: SparkSession, root: str) -> DataFrame:
    return M.focus_vs_baseline(star(spark, root))


def delay_attribution_report(spark: SparkSession, root: str) -> DataFrame:
    return M.delay_attribution(star(spark, root))


def delay_distribution_report(spark: SparkSession, root: str) -> DataFrame:
    return M.delay_distribution(star(spark, root))


def approx_delay_quartiles_report(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_delay_quartiles(star(spark, root))


def monthly_operations_report(spark: SparkSession, root: str) -> DataFrame:
    return M.monthly_operations_report(star(spark, root))


def airport_scorecard_report(spark: SparkSession, root: str) -> DataFrame:
    return M.airport_scorecard(star(spark, root, airports=True))


def holiday_calendar_report(spark: SparkSession, root: str) -> DataFrame:
    """The calendar over all staged rows with the holiday flag and name filled in."""
    cal = dims.dim_date_build(staged_rows(spark, root))
    return dims.holiday_calendar(cal, read_table(spark, root, "holidays"))


def holiday_performance_report(spark: SparkSession, root: str) -> DataFrame:
    return M.holiday_performance(star(spark, root), holiday_calendar_report(spark, root))


def merger_reliability_report(spark: SparkSession, root: str) -> DataFrame:
    family = dims.carrier_family(carrier_registry(spark, root))
    return M.merger_reliability(star(spark, root), family)


# ---------------------------------------------------------------- fact-level reports


def shock_timeline_report(spark: SparkSession, root: str) -> DataFrame:
    return M.shock_timeline(loaded_fact(spark, root))


def delay_concentration_report(spark: SparkSession, root: str) -> DataFrame:
    return M.delay_concentration(loaded_fact(spark, root))


def cause_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return M.cause_coverage(loaded_fact(spark, root))


def top_delayed_routes_report(spark: SparkSession, root: str) -> DataFrame:
    return M.top_delayed_routes(loaded_fact(spark, root))


def disrupted_flights_report(spark: SparkSession, root: str) -> DataFrame:
    return M.disrupted_flights(loaded_fact(spark, root, keep=["CancellationCode"]))


def route_dimension_report(spark: SparkSession, root: str) -> DataFrame:
    return dims.route_dimension(loaded_fact(spark, root))


def airframe_stats_scheduled_report(spark: SparkSession, root: str) -> DataFrame:
    return S.airframe_stats_scheduled(loaded_fact(spark, root))


def tail_cycles_report(spark: SparkSession, root: str) -> DataFrame:
    return S.tail_cycles(loaded_fact(spark, root))


def carrier_station_tails_report(spark: SparkSession, root: str) -> DataFrame:
    return S.carrier_station_tails(loaded_fact(spark, root))


def fleet_transfers_report(spark: SparkSession, root: str) -> DataFrame:
    return S.fleet_transfers(loaded_fact(spark, root))


def airframe_wear_report(spark: SparkSession, root: str) -> DataFrame:
    return S.airframe_wear(loaded_fact(spark, root))


# ---------------------------------------------------------------- rotations


def next_leg_report(spark: SparkSession, root: str) -> DataFrame:
    out = R.next_leg(loaded_fact(spark, root))
    return out.select("FlightKey", "TailNumber", "FlightDate", "SchedDepTime", "SchedArrTime", "DestAirportID",
                      "NextOrigin", "NextSchedDep", "NextDate")


def turnarounds_report(spark: SparkSession, root: str) -> DataFrame:
    return R.turnarounds(R.next_leg(loaded_fact(spark, root)))


def turnarounds_utc_report(spark: SparkSession, root: str) -> DataFrame:
    fact = loaded_fact(spark, root, keep=["CRSDepTime"])
    legs = R.next_leg(fact, carry=["CRSDepTime", "CRSElapsedTime"])
    return R.turnarounds_utc(legs, read_table(spark, root, "airport_offsets"))


def continuous_hops_report(spark: SparkSession, root: str) -> DataFrame:
    return R.continuous_hops(loaded_fact(spark, root))


def delay_propagation_report(spark: SparkSession, root: str) -> DataFrame:
    return R.delay_propagation(loaded_fact(spark, root))


def delay_chain_roots_report(spark: SparkSession, root: str) -> DataFrame:
    return R.delay_chain_roots(loaded_fact(spark, root))


def network_delay_spread_report(spark: SparkSession, root: str) -> DataFrame:
    return network.network_delay_spread(loaded_fact(spark, root))


def buffer_what_if_report(spark: SparkSession, root: str) -> DataFrame:
    return R.buffer_what_if(loaded_fact(spark, root))


# ---------------------------------------------------------------- dimensions


def dim_date_report(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_date_build(staged_rows(spark, root))


def dim_airport_report(spark: SparkSession, root: str) -> DataFrame:
    """Airport dimension after appending each month's new airports in calendar order."""
    return dims.dim_airport_first_seen(with_file_month(staged_rows(spark, root)).where(is_data_row()), "FileMonth")


def dim_airport_versions_report(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_airport_versions(staged_rows(spark, root))


def airport_history_scd2_report(spark: SparkSession, root: str) -> DataFrame:
    return dims.airport_history_scd2(staged_rows(spark, root))


def dim_carrier_seed_report(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_carrier_seed(carrier_registry(spark, root))


def infer_carriers_report(spark: SparkSession, root: str) -> DataFrame:
    seed = dims.dim_carrier_seed(carrier_registry(spark, root))
    return dims.infer_carriers(staged_rows(spark, root), seed)


def dim_airframe_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Airframe keys after loading every month: months with an over-long tail add none."""
    batches = with_file_month(staged_rows(spark, root))
    tails = dims.airframe_tails(batches, "FileMonth")
    bad = tails.where(F.length("TailNumber") > 10).select("FileMonth").distinct()
    good = tails.join(F.broadcast(bad), "FileMonth", "left_anti").select("TailNumber").distinct()
    return dims.empty_airframe_stats(good)


def airframe_stats_refresh_report(spark: SparkSession, root: str) -> DataFrame:
    return loaded_warehouse(spark, root).dim_airframe


def carrier_fleet_refresh_report(spark: SparkSession, root: str) -> DataFrame:
    return loaded_warehouse(spark, root).dim_carrier


def calendar_gaps_report(spark: SparkSession, root: str) -> DataFrame:
    return dims.calendar_gaps(loaded_warehouse(spark, root).dim_date)


def airport_city_lookup_report(spark: SparkSession, root: str) -> DataFrame:
    return dims.airport_city_lookup(dim_airport_report(spark, root))


# ---------------------------------------------------------------- route network


def delay_cause_report(spark: SparkSession, root: str) -> DataFrame:
    return network.delay_cause_drilldown(loaded_fact(spark, root))


def same_route_report(spark: SparkSession, root: str) -> DataFrame:
    return network.same_route_benchmark(loaded_fact(spark, root))


def network_shape_report(spark: SparkSession, root: str) -> DataFrame:
    return network.network_shape_change(loaded_fact(spark, root))


def diversion_alternates_report(spark: SparkSession, root: str) -> DataFrame:
    return network.diversion_alternates(loaded_fact(spark, root, keep=network.DIVERSION_COLUMNS))


def station_recovery_report(spark: SparkSession, root: str) -> DataFrame:
    return network.station_recovery(loaded_fact(spark, root))


def revisions_stream_latest_report(spark: SparkSession, root: str) -> DataFrame:
    """The restatement stream folded to one current row per flight, in a fresh output folder."""
    from contrail.sources.tables import shared_scratch
    from contrail.streaming.revisions import run_latest_revisions

    # a pattern, since a stream takes no path of a single file; it names a table of one file and a folder of files
    table = f"{root.rstrip('/')}/ontime_revisions.parque[t]"
    return run_latest_revisions(spark, table, shared_scratch(spark, "revisions"), shared_scratch(spark, "revisions-ckpt"))


def fleet_utilisation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier and month: active tails, legs per tail-day and mean same-day ground time."""
    return R.fleet_utilisation(loaded_fact(spark, root))


# ---------------------------------------------------------------- forecasts and versions


def late_arrival_report(spark: SparkSession, root: str, split: dt.date = dt.date(2006, 1, 1)) -> DataFrame:
    """The chance of a late arrival for every flight from ``split`` on, learned from earlier ones."""
    return late_arrival_forecast(loaded_fact(spark, root), split)


def flight_airport_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Every flight with the code and city its airports had on that day."""
    return flight_airport_history(loaded_fact(spark, root), dims.airport_history_scd2(staged_rows(spark, root)))


#: Source columns that may identify a flight.
KEY_CANDIDATES = ["FlightDate", "DOT_ID_Reporting_Airline", "Flight_Number_Reporting_Airline", "Tail_Number",
                  "OriginAirportID", "DestAirportID", "CRSDepTime", "CRSArrTime"]


def minimal_flight_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Every smallest set of source columns that identifies a flight; exactly repeated records count once."""
    from contrail.schemas import STAGED_COLUMNS

    rows = staged_rows(spark, root).where(is_data_row() & real_date("FlightDate").isNotNull())
    source = [c for c in STAGED_COLUMNS if c != "SourceFile"]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*source), {"ignoreNullFields": "false"}), 256)).alias("_digest")
    return minimal_keys(rows.select(digest, *KEY_CANDIDATES).distinct(), KEY_CANDIDATES)


def fact_version_diff_report(spark: SparkSession, root: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """Flights that differ between two stored fact tables.

    By default those of the loaded fact and of the same fact after the folder's restatements.
    """
    from contrail.plans.load import table_path, write_warehouse
    from contrail.plans.revisions import upsert_revisions
    from contrail.schemas import FACT_SCHEMA
    from contrail.sources.tables import read_or_empty, replace_table, shared_scratch

    if old is None:
        old = shared_scratch(spark, "fact")
        replace_table(loaded_fact(spark, root), old, ["FlightMonth"])
    if new is None:
        warehouse = shared_scratch(spark, "warehouse")
        write_warehouse(spark, loaded_warehouse(spark, root), warehouse)
        upsert_revisions(spark, read_table(spark, root, "ontime_revisions"), carrier_registry(spark, root), warehouse)
        new = table_path(warehouse, "fact_flight")
    return materialize(fact_version_diff(*[read_or_empty(spark, p, FACT_SCHEMA) for p in (old, new)]), "fact-differences")


def place_names_report(spark: SparkSession, root: str) -> DataFrame:
    """The spelling to use for every airport city, within its state, and every carrier."""
    airports = dims.stack_roles(staged_rows(spark, root).where(is_data_row()), ["CityName", "State"])
    cities = airports.groupBy(F.lit("city").alias("Kind"), F.upper(F.trim("State")).alias("Area"), F.col("CityName").alias("Name")).agg(F.count("*").alias("Rows"))
    carriers = carrier_registry(spark, root).groupBy(F.lit("carrier").alias("Kind"), F.lit("").alias("Area"), F.col("CarrierName").alias("Name")).agg(F.count("*").alias("Rows"))
    return name_variants(cities.unionByName(carriers))
