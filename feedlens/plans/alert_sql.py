"""Reference SQL (DuckDB dialect) for the alert jobs: buckets over the 24 hours before
2024-06-22 19:45 UTC, or over the whole log for the replays."""

T = "(time AT TIME ZONE 'UTC')"
P = f"time_bucket(INTERVAL '15 minutes', {T})"
RANGE = "time >= TIMESTAMPTZ '2024-06-21 19:45:00+00' AND time < TIMESTAMPTZ '2024-06-22 19:45:00+00'"
VIEWS = "CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT)"
LIKES = "CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT)"
CTR = f"CASE WHEN {VIEWS} = 0 THEN NULL ELSE round_even({LIKES} / {VIEWS}, 3) END"


def _feed(where: str) -> str:
    return f"""SELECT {P} AS period, count(DISTINCT user_id) AS users_feed, {VIEWS} AS views, {LIKES} AS likes,
       {CTR} AS ctr FROM feed_actions WHERE {where} GROUP BY 1"""


def _messages(where: str) -> str:
    return f"""SELECT {P} AS period, count(DISTINCT user_id) AS users_messages, count(*) AS messages
       FROM message_actions WHERE {where} GROUP BY 1"""


def _joined(where: str) -> str:
    return f"""SELECT f.period, users_feed, views, likes, ctr, users_messages, messages
FROM ({_feed(where)}) f JOIN ({_messages(where)}) m ON f.period = m.period"""


FEED_BUCKET_METRICS_SQL = _feed(RANGE)
MESSAGE_BUCKET_METRICS_SQL = _messages(RANGE)
BUCKET_METRICS_SQL = _joined(RANGE)

BUCKET_METRICS_FILLED_SQL = f"""
WITH spine AS (SELECT unnest(generate_series(TIMESTAMP '2024-06-21 19:45:00', TIMESTAMP '2024-06-22 19:30:00',
                                            INTERVAL '15 minutes')) AS period),
f AS ({_feed(RANGE)}), m AS ({_messages(RANGE)})
SELECT spine.period, coalesce(users_feed, 0) AS users_feed, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       CASE WHEN coalesce(views, 0) = 0 THEN NULL ELSE round_even(likes / views, 3) END AS ctr,
       coalesce(users_messages, 0) AS users_messages, coalesce(messages, 0) AS messages
FROM spine LEFT JOIN f ON f.period = spine.period LEFT JOIN m ON m.period = spine.period
"""


def _long(metrics_sql: str, keys: str = "period") -> str:
    cols = ["users_feed", "views", "likes", "ctr", "users_messages", "messages"]
    return " UNION ALL ".join(
        f"SELECT {keys}, '{c}' AS metric, CAST({c} AS DOUBLE) AS value FROM ({metrics_sql})" for c in cols
    )


def _bands(series_sql: str, part: str = "metric", s: int = 5, q: int = 7, a: int = 3) -> str:
    """Raw sigma (``s`` rows) and IQR (``q`` rows) bands of previous rows, then causal smoothing."""
    w = f"PARTITION BY {part} ORDER BY period"
    return f"""
raw AS (
  SELECT *,
    CASE WHEN count(value) OVER ({w} ROWS BETWEEN {s} PRECEDING AND 1 PRECEDING) = {s} THEN
      avg(value) OVER ({w} ROWS BETWEEN {s} PRECEDING AND 1 PRECEDING)
      - {a} * stddev_samp(value) OVER ({w} ROWS BETWEEN {s} PRECEDING AND 1 PRECEDING) END AS s_lo,
    CASE WHEN count(value) OVER ({w} ROWS BETWEEN {s} PRECEDING AND 1 PRECEDING) = {s} THEN
      avg(value) OVER ({w} ROWS BETWEEN {s} PRECEDING AND 1 PRECEDING)
      + {a} * stddev_samp(value) OVER ({w} ROWS BETWEEN {s} PRECEDING AND 1 PRECEDING) END AS s_hi,
    CASE WHEN count(value) OVER ({w} ROWS BETWEEN {q} PRECEDING AND 1 PRECEDING) = {q} THEN
      quantile_cont(value, 0.25) OVER ({w} ROWS BETWEEN {q} PRECEDING AND 1 PRECEDING) END AS q1,
    CASE WHEN count(value) OVER ({w} ROWS BETWEEN {q} PRECEDING AND 1 PRECEDING) = {q} THEN
      quantile_cont(value, 0.75) OVER ({w} ROWS BETWEEN {q} PRECEDING AND 1 PRECEDING) END AS q3
  FROM ({series_sql})),
bands AS (
  SELECT *,
    avg(s_lo) OVER ({w} ROWS BETWEEN {s // 2} PRECEDING AND CURRENT ROW) AS sigma_low,
    avg(s_hi) OVER ({w} ROWS BETWEEN {s // 2} PRECEDING AND CURRENT ROW) AS sigma_up,
    avg(q1 - {a} * (q3 - q1)) OVER ({w} ROWS BETWEEN {q // 2} PRECEDING AND CURRENT ROW) AS iqr_low,
    avg(q3 + {a} * (q3 - q1)) OVER ({w} ROWS BETWEEN {q // 2} PRECEDING AND CURRENT ROW) AS iqr_up,
    max(period) OVER (PARTITION BY {part}) AS last_period
  FROM raw),
flagged AS (
  SELECT *,
    coalesce(value < sigma_low - 1e-9 OR value > sigma_up + 1e-9, false) AS sigma_anomaly,
    coalesce(value < iqr_low - 1e-9 OR value > iqr_up + 1e-9, false) AS iqr_anomaly
  FROM bands)
"""


_SERIES = _long(BUCKET_METRICS_SQL)

SIGMA_BAND_SQL = f"""WITH {_bands(_SERIES)}
SELECT metric, period, value, sigma_low AS low, sigma_up AS up, sigma_anomaly AS is_anomaly FROM flagged"""

IQR_BAND_SQL = f"""WITH {_bands(_SERIES)}
SELECT metric, period, value, iqr_low AS low, iqr_up AS up, iqr_anomaly AS is_anomaly FROM flagged"""

CONSENSUS_ALERTS_SQL = f"""WITH {_bands(_SERIES)}
SELECT metric, period, value, sigma_low, sigma_up, iqr_low, iqr_up FROM flagged
WHERE period = last_period AND sigma_anomaly AND iqr_anomaly"""

ALERT_CONTEXT_SQL = f"""WITH {_bands(_SERIES)},
alerting AS (SELECT DISTINCT metric FROM flagged WHERE period = last_period AND sigma_anomaly AND iqr_anomaly),
centred AS (
  SELECT metric, period, value,
    avg(q1 - 3 * (q3 - q1)) OVER (PARTITION BY metric ORDER BY period ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS low,
    avg(q3 + 3 * (q3 - q1)) OVER (PARTITION BY metric ORDER BY period ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS up
  FROM raw)
SELECT * FROM centred WHERE metric IN (SELECT metric FROM alerting)"""

ALERT_BACKTEST_SQL = f"""WITH {_bands(_long(_joined("time IS NOT NULL")))}
SELECT metric, period, value, sigma_low, sigma_up, iqr_low, iqr_up FROM flagged WHERE sigma_anomaly AND iqr_anomaly"""

_OS_FEED = f"""SELECT coalesce(os, 'unknown') AS os, {P} AS period, count(DISTINCT user_id) AS users_feed,
  {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr FROM feed_actions GROUP BY 1, 2"""
_OS_MSG = f"""SELECT coalesce(os, 'unknown') AS os, {P} AS period, count(DISTINCT user_id) AS users_messages,
  count(*) AS messages FROM message_actions GROUP BY 1, 2"""
_OS_JOINED = f"""SELECT f.os, f.period, users_feed, views, likes, ctr, users_messages, messages
FROM ({_OS_FEED}) f JOIN ({_OS_MSG}) m ON f.os = m.os AND f.period = m.period"""

ALERT_BACKTEST_BY_OS_SQL = f"""WITH {_bands(_long(_OS_JOINED, "os, period"), "os, metric")}
SELECT os, metric, period, value, sigma_low, sigma_up, iqr_low, iqr_up FROM flagged WHERE sigma_anomaly AND iqr_anomaly"""

_WHOLE_LOG = _long(_joined("time IS NOT NULL"))
_INCIDENTS = """incidents AS (SELECT * FROM (VALUES
  (1, TIMESTAMP '2024-06-20 13:00:00', TIMESTAMP '2024-06-20 13:45:00'),
  (2, TIMESTAMP '2024-06-22 19:30:00', TIMESTAMP '2024-06-22 19:45:00'),
  (3, TIMESTAMP '2024-06-12 00:00:00', TIMESTAMP '2024-06-13 00:00:00')) AS t(incident, lo, hi))"""


def _precision(s: int, q: int, a: int) -> str:
    return f"""(WITH {_bands(_WHOLE_LOG, s=s, q=q, a=a)}, {_INCIDENTS},
names AS (SELECT unnest(['users_feed', 'views', 'likes', 'ctr', 'users_messages', 'messages']) AS metric),
alerts AS (SELECT metric, period, incident FROM flagged LEFT JOIN incidents ON period >= lo AND period < hi WHERE sigma_anomaly AND iqr_anomaly)
SELECT {s} AS sigma_n, {q} AS iqr_n, {a} AS a, metric, count(period) AS alerts, count(incident) AS hits,
       CASE WHEN count(period) > 0 THEN count(incident) / count(period) END AS precision, count(DISTINCT incident) AS incidents_found
FROM names LEFT JOIN alerts USING (metric) GROUP BY ALL)"""


ALERT_PRECISION_BY_METRIC_SQL = " UNION ALL ".join(_precision(s, q, a) for s in (5, 10) for q in (7, 14) for a in (2, 3, 4))

_VALUES = ", ".join(f"{{'d': '{c}', 'v': coalesce(CAST({c} AS VARCHAR), 'unknown')}}" for c in ("os", "gender", "age", "country", "source"))
_FIGURE = """CASE WHEN metric LIKE 'users%' THEN count(DISTINCT user_id) FILTER ({0}) WHEN metric = 'messages' THEN count(*) FILTER ({0})
    WHEN metric = 'views' THEN count(*) FILTER ({0} AND action = 'view') WHEN metric = 'likes' THEN count(*) FILTER ({0} AND action = 'like')
    ELSE round_even(count(*) FILTER ({0} AND action = 'like') / nullif(count(*) FILTER ({0} AND action = 'view'), 0), 3) END"""

ALERT_BREAKDOWN_SQL = f"""WITH alerts AS ({ALERT_BACKTEST_SQL}),
neighbours AS (SELECT period, lag(period) OVER (ORDER BY period) AS before FROM ({_joined("time IS NOT NULL")})),
events AS (
  SELECT 'feed' AS log, {P} AS bucket, user_id, action, unnest([{_VALUES}]) AS part FROM feed_actions
  UNION ALL SELECT 'messages', {P}, user_id, NULL, unnest([{_VALUES}]) FROM message_actions),
parts AS (
  SELECT metric, a.period, part.d AS dimension, part.v AS dimension_value,
    {_FIGURE.format("e.bucket = a.period")} AS value, {_FIGURE.format("e.bucket < a.period")} AS previous
  FROM alerts a JOIN neighbours n ON a.period = n.period
  JOIN events e ON e.bucket IN (a.period, n.before) AND (e.log = 'messages') = (metric IN ('users_messages', 'messages'))
  GROUP BY metric, a.period, part.d, part.v)
SELECT *, value - previous AS change FROM parts"""
