"""Taxi queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.sources.jdbc import get_session_database
from tallyhouse.sources.tables import table_path
