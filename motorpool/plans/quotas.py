"""Quota jobs over the API request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorpool.operators import quotas
from motorpool.sources import load_table


def quota_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Clients over the sign-in, booking or overall quota in clock-aligned windows."""
    return quotas.quota_breaches(load_table(spark, root, "request_log"))


def quota_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Every request the live rate limiters would have refused, and which limiter refused it."""
    return quotas.quota_rejections(load_table(spark, root, "request_log"))
