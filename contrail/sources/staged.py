"""Staged flight rows: all-text records in the 109-column layout plus ``SourceFile``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import is_data_row, month_of_file
from contrail.sources.tables import read_table


def read_staged(spark: SparkSession, root: str, name: str = "ontime_rows") -> DataFrame:
    """The staged rows table of a data folder."""
    return read_table(spark, root, name)


def with_file_month(staged: DataFrame) -> DataFrame:
    """Adds ``FileMonth`` (``yyyyMM``) from the ``otp_YYYY_MM`` file name."""
    return staged.withColumn("FileMonth", month_of_file("SourceFile"))


def month_batch(staged: DataFrame, year: int, month: int) -> DataFrame:
    """A month's batch: data rows of every file named ``otp_YYYY_MM...``, late rows included."""
    prefix = f"otp_{year:04d}_{month:02d}"
    return staged.where(F.col("SourceFile").startswith(prefix) & is_data_row())


def data_rows(staged: DataFrame) -> DataFrame:
    """Rows whose first field is neither NULL nor a repeated header."""
    return staged.where(is_data_row())
