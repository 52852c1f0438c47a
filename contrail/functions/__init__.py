"""Column expressions used across the warehouse: all native Spark, no Python UDFs."""

from contrail.functions.columns import (
    as_count,
    as_flag,
    as_int,
    as_minutes,
    clock_minutes,
    clock_text,
    flight_key,
    flight_key_text,
    hash_key,
    is_data_row,
    month_of_file,
    read_decimal,
    real_date,
    warehouse_tail,
    yyyymm,
)

__all__ = [
    "as_count",
    "as_flag",
    "as_int",
    "as_minutes",
    "clock_minutes",
    "clock_text",
    "flight_key",
    "flight_key_text",
    "hash_key",
    "is_data_row",
    "month_of_file",
    "read_decimal",
    "real_date",
    "warehouse_tail",
    "yyyymm",
]
