"""Templated SQL over the event logs, in Spark's own dialect.

Templates name tables as ``{feed}`` and ``{messages}`` (or any other name passed in
``tables``); values are bound as named parameters (``:as_of``), never pasted into the
text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_source(spark: SparkSession, text: str, tables: Mapping[str, DataFrame], args: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``text`` with each ``{name}`` replaced by the matching DataFrame."""
    return spark.sql(text, args=dict(args or {}), **dict(tables))


# Daily feed audience, views, likes and sent messages per os over a time range.
DAILY_ACTIVITY_BY_OS = """
WITH f AS (
  SELECT to_date(time) AS date, coalesce(os, 'unknown') AS os,
         count(DISTINCT user_id) AS users,
         count_if(action = 'view') AS views,
         count_if(action = 'like') AS likes
  FROM {feed}
  WHERE time >= CAST(:start AS TIMESTAMP) AND time < CAST(:end AS TIMESTAMP)
  GROUP BY 1, 2
), m AS (
  SELECT to_date(time) AS date, coalesce(os, 'unknown') AS os, count(*) AS messages
  FROM {messages}
  WHERE time >= CAST(:start AS TIMESTAMP) AND time < CAST(:end AS TIMESTAMP)
  GROUP BY 1, 2
)
SELECT date, os, users, views, likes, coalesce(m.messages, 0) AS messages
FROM f LEFT JOIN m USING (date, os)
"""
