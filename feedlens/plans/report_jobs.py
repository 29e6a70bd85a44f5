"""Daily feed and app report jobs and the metric queries behind them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import as_date, date_lit, ts_lit
from feedlens.operators import churn, cohorts, recommend, reports, sessions
from feedlens.session import run_dir, use_utc
from feedlens.sources import sinks
from feedlens.sources.logs import Logs, read_outbox, table_path
from feedlens.sources.sql import DAILY_ACTIVITY_BY_OS, sql_source

AS_OF = "2024-06-13"


def feed_daily_kpis(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 8) -> DataFrame:
    """Daily feed KPIs of the ``days`` dates before ``as_of``."""
    return reports.feed_daily_kpis(Logs.load(spark, data_dir).feed, as_of, days)


def feed_daily_kpis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed KPIs over the whole log with an approximate DAU."""
    return reports.feed_daily_kpis(Logs.load(spark, data_dir).feed, None, None, approx=True)


def feed_report_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The latest day's KPIs as one report row with a message text."""
    return reports.feed_report_summary(feed_daily_kpis(spark, data_dir, as_of))


def _report_message(summary: DataFrame, kind: str, as_of, text_col: str = "text") -> DataFrame:
    period = ts_lit(as_date(as_of) - dt.timedelta(days=1))
    return summary.select(F.lit(kind).alias("kind"), period.alias("period"), F.lit("summary").alias("metric"), F.col(text_col).alias("text"))


def _outbox(spark: SparkSession, data_dir: str, outbox: str | None) -> str:
    """The outbox to append to; a fresh one is seeded from the data folder's ``alert_outbox``."""
    if outbox is None:
        outbox = run_dir(spark, "outbox")
        sinks.seed_table(read_outbox(spark, table_path(data_dir, "alert_outbox")), outbox)
    return outbox


def feed_daily_report(spark: SparkSession, data_dir: str, as_of=AS_OF, outbox: str | None = None, charts: str | None = None) -> DataFrame:
    """The daily feed report: eight days of KPIs, one summary message queued once, and the
    chart series written to ``charts``. Returns the KPIs.

    Without feed rows on the day before ``as_of`` no message is queued, so a later run can still
    report that day."""
    use_utc(spark)
    outbox = _outbox(spark, data_dir, outbox)
    charts = charts or run_dir(spark, "feed_charts")
    kpis = feed_daily_kpis(spark, data_dir, as_of).cache()
    report_day = kpis.where(F.col("date") == date_lit(as_date(as_of) - dt.timedelta(days=1)))
    sinks.write_outbox(_report_message(reports.feed_report_summary(report_day), "feed_report", as_of), outbox)
    reports.report_series("feed", kpis, reports.FEED_KPIS).write.mode("overwrite").parquet(charts)
    return kpis


def new_users(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 8) -> DataFrame:
    logs = Logs.load(spark, data_dir)
    return cohorts.new_users(logs.feed, logs.messages, as_of, days)


def new_users_app_scope(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 8) -> DataFrame:
    logs = Logs.load(spark, data_dir)
    return cohorts.new_users_app_scope(logs.feed, logs.messages, as_of, days)


def active_user_days(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 8) -> DataFrame:
    logs = Logs.load(spark, data_dir)
    return cohorts.active_user_days(logs.feed, logs.messages, as_of, days)


def _retention(logs: Logs, as_of) -> DataFrame:
    return cohorts.day1_retention(
        cohorts.new_users(logs.feed, logs.messages, as_of, 8), cohorts.active_user_days(logs.feed, logs.messages, as_of, 8), as_of, 7
    )


def day1_retention(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """New users and day-one retention of the last seven dates, on the return day."""
    return _retention(Logs.load(spark, data_dir), as_of)


def new_users_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = Logs.load(spark, data_dir)
    return cohorts.new_users_by_source(logs.feed, logs.messages)


def day1_retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = Logs.load(spark, data_dir)
    return cohorts.day1_retention_by_source(logs.feed, logs.messages)


def weekly_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active users split into new, retained and returned, with those who left."""
    logs = Logs.load(spark, data_dir)
    return cohorts.weekly_audience_flow(logs.feed, logs.messages)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = Logs.load(spark, data_dir)
    return cohorts.weekly_retention(logs.feed, logs.messages)


def service_overlap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users of the feed only, of the messenger only and of both."""
    logs = Logs.load(spark, data_dir)
    return cohorts.service_overlap(logs.feed, logs.messages)


def app_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = Logs.load(spark, data_dir)
    return reports.app_user_daily(logs.feed, logs.messages)


def app_daily_kpis(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    logs = Logs.load(spark, data_dir)
    return reports.app_daily_kpis(logs.feed, logs.messages, as_of, 7)


def app_daily_kpis_with_messenger(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    logs = Logs.load(spark, data_dir)
    return reports.app_daily_kpis(logs.feed, logs.messages, as_of, 7, include_message_only=True)


def top_posts(spark: SparkSession, data_dir: str, day="2024-06-12", k: int = 50) -> DataFrame:
    return reports.top_posts(Logs.load(spark, data_dir).feed, day, k)


def top_posts_daily(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return reports.top_posts_daily(Logs.load(spark, data_dir).feed, k)


def _app_series(logs: Logs, as_of) -> DataFrame:
    kpis = reports.to_series(reports.app_daily_kpis(logs.feed, logs.messages, as_of, 7), ["dau", "views", "likes", "messages"])
    retention = reports.to_series(_retention(logs, as_of), ["new_users", "retention_rate"])
    return kpis.unionByName(retention)


def day_over_day(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Day-over-day changes of the app report metrics over the last seven dates."""
    return reports.day_over_day(_app_series(Logs.load(spark, data_dir), as_of))


def app_report_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return reports.app_report_summary(day_over_day(spark, data_dir, as_of))


def _series(logs: Logs, as_of) -> DataFrame:
    feed = reports.report_series("feed", reports.feed_daily_kpis(logs.feed, as_of, 8), reports.FEED_KPIS)
    app = reports.report_series("app", reports.app_daily_kpis(logs.feed, logs.messages, as_of, 7), reports.APP_KPIS)
    retention = reports.report_series("app", _retention(logs, as_of), ["new_users", "retention_rate"])
    return feed.unionByName(app).unionByName(retention)


def report_series(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Chart data of both reports."""
    return _series(Logs.load(spark, data_dir), as_of)


def app_daily_report(
    spark: SparkSession,
    data_dir: str,
    as_of=AS_OF,
    outbox: str | None = None,
    top_posts_file: str | None = None,
    charts: str | None = None,
) -> DataFrame:
    """The daily app report: the report day's day-over-day rows (returned), the top 50
    posts as pipe-separated text, one message queued once, and the seven-day chart series.

    Without feed rows on the report day no message is queued, so a later run can still report it."""
    use_utc(spark)
    logs = Logs.load(spark, data_dir)
    outbox = _outbox(spark, data_dir, outbox)
    top_posts_file = top_posts_file or run_dir(spark, "top_posts")
    charts = charts or run_dir(spark, "app_charts")
    report_day = as_date(as_of) - dt.timedelta(days=1)
    # The seven-day KPIs and retention feed three outputs; both are a few rows computed
    # from full-history scans, so they are kept in memory for this job instead of
    # recomputed per output (a lost block is recomputed deterministically).
    kpis = reports.app_daily_kpis(logs.feed, logs.messages, as_of, 7).cache()
    retention = _retention(logs, as_of).cache()
    series = reports.to_series(kpis, ["dau", "views", "likes", "messages"]).unionByName(
        reports.to_series(retention, ["new_users", "retention_rate"])
    )
    changes = reports.day_over_day(series).cache()
    sinks.export_csv(reports.top_posts(logs.feed, report_day, 50).select("post_id", "views", "likes"), top_posts_file)
    summary = reports.app_report_summary(changes).select(F.concat_ws(" ", "audience", "events").alias("text"))
    if not kpis.where(F.col("date") == date_lit(report_day)).isEmpty():
        sinks.write_outbox(_report_message(summary, "app_report", as_of), outbox)
    app = reports.report_series("app", kpis, reports.APP_KPIS)
    app.unionByName(reports.report_series("app", retention, ["new_users", "retention_rate"])).write.mode("overwrite").parquet(charts)
    return changes.where(F.col("date") == F.lit(report_day.isoformat()).cast("date"))


def session_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Join both logs into user sessions, store them in ``target``, one partition per start date, and
    report per date how many there are and how long they last.

    Late rows can join or lengthen old sessions, so every run replaces the whole table."""
    logs = Logs.load(spark, data_dir)
    target = target or run_dir(spark, "sessions")
    found = sessions.user_sessions(logs.feed, logs.messages)
    together = found.hint("rebalance", F.col("date"))
    together.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(target)
    return sessions.session_days(spark.read.schema(found.schema).parquet(target))


def related_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The list shown under each post: the posts that the same users like."""
    return recommend.related_posts(Logs.load(spark, data_dir).feed, k)


def _store_day(rows: DataFrame, target: str, as_of) -> DataFrame:
    """Store the rows of one run date in place of those of an earlier run, and read them back."""
    path = f"{target}/as_of={as_date(as_of).isoformat()}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def feed_recommendations(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 20, target: str | None = None) -> DataFrame:
    """Nightly job: the best unseen posts of each active user, stored by run date in ``target``."""
    found = recommend.recommendations(Logs.load(spark, data_dir).feed, as_of, k)
    return _store_day(found, target or run_dir(spark, "recommendations"), as_of)


def churn_scores(spark: SparkSession, data_dir: str, as_of="2024-06-17", target: str | None = None) -> DataFrame:
    """Weekly job: each recently active user's chance of staying away next week, stored by run date in ``target``."""
    logs = Logs.load(spark, data_dir)
    return _store_day(churn.churn_scores(logs.feed, logs.messages, as_of), target or run_dir(spark, "churn_scores"), as_of)


def dau_change_by_dimension(spark: SparkSession, data_dir: str, day="2024-06-20") -> DataFrame:
    return reports.dau_change_by_dimension(Logs.load(spark, data_dir).feed, day)


def sql_template_query(spark: SparkSession, data_dir: str, text: str = DAILY_ACTIVITY_BY_OS, args: dict | None = None) -> DataFrame:
    """Run a templated SQL text over both logs (``{feed}``, ``{messages}``)."""
    logs = Logs.load(spark, data_dir)
    params = args if args is not None else {"start": "2024-06-10 00:00:00", "end": "2024-06-17 00:00:00"}
    return sql_source(spark, text, {"feed": logs.feed, "messages": logs.messages}, params)
