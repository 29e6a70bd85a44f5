"""Reference SQL (DuckDB dialect) for the report and cohort jobs at their default
parameters: as_of 2024-06-13, so the eight-day window is 06-05..06-12 and the seven-day
window 06-06..06-12."""

D = "CAST(time AT TIME ZONE 'UTC' AS DATE)"
VIEWS = "CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT)"
LIKES = "CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT)"
W8 = "BETWEEN DATE '2024-06-05' AND DATE '2024-06-12'"
W7 = "BETWEEN DATE '2024-06-06' AND DATE '2024-06-12'"

FEED_DAILY_KPIS_SQL = f"""
SELECT {D} AS date, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes,
       CASE WHEN {VIEWS} = 0 THEN NULL ELSE {LIKES} / {VIEWS} END AS ctr
FROM feed_actions WHERE {D} {W8} GROUP BY 1
"""

NEW_USERS_CTE = f"""
starts AS (SELECT user_id, min({D}) AS start_date FROM feed_actions GROUP BY 1
           UNION ALL SELECT user_id, min({D}) FROM message_actions GROUP BY 1),
nu AS (SELECT DISTINCT user_id, start_date FROM starts WHERE start_date {W8}),
ad AS (SELECT DISTINCT user_id, {D} AS date FROM feed_actions WHERE {D} {W8}
       UNION SELECT DISTINCT user_id, {D} FROM message_actions WHERE {D} {W8})
"""

NEW_USERS_SQL = f"WITH {NEW_USERS_CTE} SELECT user_id, start_date FROM nu"

ACTIVE_USER_DAYS_SQL = f"WITH {NEW_USERS_CTE} SELECT user_id, date FROM ad"

RETENTION_CTE = f"""
{NEW_USERS_CTE},
sizes AS (SELECT start_date, count(*) AS n FROM nu GROUP BY 1),
ret AS (SELECT start_date, count(*) AS r FROM nu
        WHERE EXISTS (SELECT 1 FROM ad WHERE ad.user_id = nu.user_id AND ad.date = nu.start_date + 1) GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(DATE '2024-06-06', DATE '2024-06-12', INTERVAL 1 DAY)) AS DATE) AS date),
retention AS (
  SELECT spine.date, CAST(coalesce(s.n, 0) AS BIGINT) AS new_users, CAST(coalesce(r.r, 0) AS BIGINT) AS retained,
         CASE WHEN p.n IS NULL OR p.n = 0 THEN NULL ELSE coalesce(r.r, 0) / p.n END AS retention_rate
  FROM spine LEFT JOIN sizes s ON s.start_date = spine.date
             LEFT JOIN sizes p ON p.start_date = spine.date - 1
             LEFT JOIN ret r ON r.start_date = spine.date - 1)
"""

DAY1_RETENTION_SQL = f"WITH {RETENTION_CTE} SELECT * FROM retention"


def _app_kpis(join: str) -> str:
    return f"""
f AS (SELECT {D} AS date, user_id, {VIEWS} AS v, {LIKES} AS l FROM feed_actions WHERE {D} {W7} GROUP BY 1, 2),
m AS (SELECT {D} AS date, user_id, count(*) AS n FROM message_actions WHERE {D} {W7} GROUP BY 1, 2),
k AS (SELECT coalesce(f.date, m.date) AS date, count(*) AS dau, CAST(coalesce(sum(v), 0) AS BIGINT) AS views,
             CAST(coalesce(sum(l), 0) AS BIGINT) AS likes, CAST(coalesce(sum(n), 0) AS BIGINT) AS messages
      FROM f {join} m ON f.date = m.date AND f.user_id = m.user_id GROUP BY 1),
kpis AS (SELECT date, dau, views, likes, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr, messages FROM k)
"""


APP_DAILY_KPIS_SQL = f"WITH {_app_kpis('LEFT JOIN')} SELECT * FROM kpis"

APP_DAILY_KPIS_WITH_MESSENGER_SQL = f"WITH {_app_kpis('FULL OUTER JOIN')} SELECT * FROM kpis"

TOP_POSTS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, post_id, views, likes FROM (
  SELECT post_id, {VIEWS} AS views, {LIKES} AS likes,
         row_number() OVER (ORDER BY {VIEWS} DESC, post_id) AS rank
  FROM feed_actions WHERE {D} = DATE '2024-06-12' GROUP BY post_id) WHERE rank <= 50
"""

TOP_POSTS_DAILY_SQL = f"""
SELECT date, CAST(rank AS INTEGER) AS rank, post_id, views, likes FROM (
  SELECT {D} AS date, post_id, {VIEWS} AS views, {LIKES} AS likes,
         row_number() OVER (PARTITION BY {D} ORDER BY {VIEWS} DESC, post_id) AS rank
  FROM feed_actions GROUP BY 1, 2) WHERE rank <= 50
"""

SERIES_CTE = f"""
{RETENTION_CTE},
{_app_kpis('LEFT JOIN')},
series AS (
  SELECT date, 'dau' AS metric, CAST(dau AS DOUBLE) AS value FROM kpis
  UNION ALL SELECT date, 'views', views FROM kpis
  UNION ALL SELECT date, 'likes', likes FROM kpis
  UNION ALL SELECT date, 'messages', messages FROM kpis
  UNION ALL SELECT date, 'new_users', new_users FROM retention
  UNION ALL SELECT date, 'retention_rate', retention_rate FROM retention)
"""

DAY_OVER_DAY_SQL = f"""
WITH {SERIES_CTE},
j AS (SELECT s.date, s.metric, s.value, p.value AS previous FROM series s
      LEFT JOIN series p ON p.metric = s.metric AND p.date = s.date - 1),
c AS (SELECT *, CASE WHEN metric = 'retention_rate' THEN 100 * (value - previous) ELSE value - previous END AS change
      FROM j)
SELECT date, metric, value, previous, change,
       CASE WHEN metric = 'retention_rate' OR previous IS NULL OR previous = 0 THEN NULL
            ELSE round_even(100 * (value / previous - 1), 2) END AS change_pct,
       CASE WHEN change IS NULL THEN NULL WHEN change >= 0 THEN 'up' ELSE 'down' END AS direction
FROM c
"""

REPORT_SERIES_SQL = f"""
WITH {SERIES_CTE},
fk AS ({FEED_DAILY_KPIS_SQL})
SELECT 'feed' AS chart, date, strftime(date, '%d.%m') AS label, metric,
       CASE WHEN metric = 'ctr' THEN value * 100 ELSE value END AS value
FROM (SELECT date, 'dau' AS metric, CAST(dau AS DOUBLE) AS value FROM fk
      UNION ALL SELECT date, 'views', views FROM fk UNION ALL SELECT date, 'likes', likes FROM fk
      UNION ALL SELECT date, 'ctr', ctr FROM fk)
UNION ALL
SELECT 'app', date, strftime(date, '%d.%m'), metric,
       CASE WHEN metric IN ('ctr', 'retention_rate') THEN value * 100 ELSE value END
FROM (SELECT * FROM series UNION ALL SELECT date, 'ctr', ctr FROM kpis)
"""

DAU_CHANGE_BY_DIMENSION_SQL = f"""
WITH r AS (SELECT {D} AS date, user_id, os, source, country FROM feed_actions
           WHERE {D} BETWEEN DATE '2024-06-19' AND DATE '2024-06-20'),
f AS (SELECT date, user_id, 'os' AS dimension, coalesce(os, 'unknown') AS dimension_value FROM r
      UNION ALL SELECT date, user_id, 'source', coalesce(source, 'unknown') FROM r
      UNION ALL SELECT date, user_id, 'country', coalesce(country, 'unknown') FROM r),
g AS (SELECT dimension, dimension_value,
             count(DISTINCT user_id) FILTER (WHERE date = DATE '2024-06-20') AS dau,
             count(DISTINCT user_id) FILTER (WHERE date = DATE '2024-06-19') AS previous_dau
      FROM f GROUP BY 1, 2)
SELECT dimension, dimension_value, dau, previous_dau, dau - previous_dau AS change FROM g
"""

APP_STARTS_CTE = f"""
fs AS (SELECT user_id, min({D}) AS d FROM feed_actions GROUP BY 1),
ms AS (SELECT user_id, min({D}) AS d FROM message_actions GROUP BY 1),
st AS (SELECT coalesce(fs.user_id, ms.user_id) AS user_id, least(fs.d, ms.d) AS start_date, fs.d AS fd, ms.d AS md
       FROM fs FULL OUTER JOIN ms ON fs.user_id = ms.user_id)
"""

NEW_USERS_APP_SCOPE_SQL = f"""
WITH {APP_STARTS_CTE}
SELECT user_id, start_date,
       CASE WHEN fd = start_date AND md = start_date THEN 'both' WHEN fd = start_date THEN 'feed' ELSE 'messages' END
         AS first_service
FROM st WHERE start_date {W8}
"""

FIRST_SOURCE_CTE = f"""
rows AS (SELECT user_id, time, source FROM feed_actions UNION ALL SELECT user_id, time, source FROM message_actions),
firsts AS (SELECT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS start_date, coalesce(source, 'unknown') AS source
           FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time, source DESC NULLS LAST) AS rn FROM rows)
           WHERE rn = 1)
"""

NEW_USERS_BY_SOURCE_SQL = f"""
WITH {FIRST_SOURCE_CTE}
SELECT start_date, source, count(*) AS new_users FROM firsts GROUP BY 1, 2
"""

DAY1_RETENTION_BY_SOURCE_SQL = f"""
WITH {FIRST_SOURCE_CTE},
active AS (SELECT DISTINCT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS date FROM rows)
SELECT start_date, source, count(*) AS cohort_size, count(a.user_id) AS retained,
       count(a.user_id) / count(*) AS retention_rate
FROM firsts f LEFT JOIN active a ON a.user_id = f.user_id AND a.date = f.start_date + 1
GROUP BY 1, 2
"""

WEEKLY_RETENTION_SQL = """
WITH rows AS (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions),
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE) AS week FROM rows),
cohort AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY 1),
last AS (SELECT max(week) AS last_week FROM weeks),
spine AS (SELECT cohort_week, cohort_size,
                 CAST(unnest(generate_series(0, CAST((last_week - cohort_week) / 7 AS BIGINT))) AS INTEGER) AS week_offset
          FROM sizes, last),
act AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS n
        FROM weeks w JOIN cohort c USING (user_id) GROUP BY 1, 2)
SELECT s.cohort_week, s.week_offset, s.cohort_size, CAST(coalesce(a.n, 0) AS BIGINT) AS active_users,
       coalesce(a.n, 0) / s.cohort_size AS retention
FROM spine s LEFT JOIN act a ON a.cohort_week = s.cohort_week AND a.week_offset = s.week_offset
"""

SERVICE_OVERLAP_SQL = """
WITH active AS (
    SELECT CAST(time AS DATE) AS date, user_id, 1 AS f, 0 AS m FROM feed_actions
    UNION ALL
    SELECT CAST(time AS DATE), user_id, 0, 1 FROM message_actions
), users AS (
    SELECT date, user_id, max(f) AS f, max(m) AS m FROM active WHERE date IS NOT NULL GROUP BY ALL
)
SELECT date,
    count(user_id) FILTER (f = 1 AND m = 0) AS feed_only,
    count(user_id) FILTER (f = 0 AND m = 1) AS messages_only,
    count(user_id) FILTER (f = 1 AND m = 1) AS both_services,
    both_services / nullif(count(user_id), 0) AS both_share
FROM users GROUP BY date
"""

WEEKLY_AUDIENCE_FLOW_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE) AS week
           FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)),
spine AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL '7 days')) AS DATE) AS week FROM a),
first AS (SELECT user_id, min(week) AS first_week FROM a GROUP BY 1),
counts AS (
  SELECT a.week, count(*) AS active, count(*) FILTER (WHERE a.week = first_week) AS new_users,
         count(p.user_id) AS retained, count(*) FILTER (WHERE a.week > first_week AND p.user_id IS NULL) AS returned
  FROM a JOIN first USING (user_id) LEFT JOIN a p ON p.user_id = a.user_id AND p.week = a.week - 7 GROUP BY 1),
lost AS (SELECT a.week + 7 AS week, count(*) AS gone FROM a
         WHERE NOT EXISTS (SELECT 1 FROM a n WHERE n.user_id = a.user_id AND n.week = a.week + 7) GROUP BY 1)
SELECT s.week, coalesce(active, 0) AS active, coalesce(new_users, 0) AS new_users, coalesce(retained, 0) AS retained,
       coalesce(returned, 0) AS returned, coalesce(gone, 0) AS gone
FROM spine s LEFT JOIN counts c ON c.week = s.week LEFT JOIN lost l ON l.week = s.week
"""

SESSION_REPORT_SQL = """WITH actions AS (
  SELECT user_id, time, true AS feed FROM feed_actions UNION ALL SELECT user_id, time, false FROM message_actions),
marked AS (SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 30 MINUTES, true) AS opens FROM actions WINDOW w AS (PARTITION BY user_id ORDER BY time)),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY time) AS session FROM marked),
sessions AS (
  SELECT user_id, min(time) AS started, epoch_us(max(time)) - epoch_us(min(time)) AS micros, bool_or(feed) AND bool_or(NOT feed) AS both_used
  FROM numbered GROUP BY user_id, session)
SELECT CAST(started AS DATE) AS date, count(DISTINCT user_id) AS users, count(*) AS sessions, count(*) FILTER (both_used) AS both_services,
  avg(micros / 6e7) AS mean_minutes, median(micros / 6e7) AS median_minutes
FROM sessions GROUP BY 1"""

RELATED_POSTS_SQL = """
WITH l AS (SELECT DISTINCT user_id, post_id FROM feed_actions WHERE action = 'like'),
n AS (SELECT post_id, count(*) AS likers FROM l GROUP BY 1),
p AS (SELECT a.post_id, b.post_id AS related_post_id, count(*) AS shared FROM l a JOIN l b ON a.user_id = b.user_id AND a.post_id <> b.post_id
      GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT p.*, shared / (a.likers + b.likers - shared) AS similarity FROM p JOIN n a USING (post_id) JOIN n b ON b.post_id = related_post_id)
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, related_post_id) AS rank, related_post_id, shared, similarity
FROM s QUALIFY rank <= 10
"""
