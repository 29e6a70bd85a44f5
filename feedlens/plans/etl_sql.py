"""Reference SQL (DuckDB dialect) for the roll-up jobs at their default parameters.

Each constant states one job's result over the tables registered as views under their
own names; the test suite compares the Spark jobs with them.
"""

# UTC date of an event time.
D = "CAST(time AT TIME ZONE 'UTC' AS DATE)"

# One profile per known user: latest feed row, else latest sent message, else none.
PROFILES_CTE = f"""
fr AS (SELECT user_id, os, gender, age, row_number() OVER (PARTITION BY user_id
        ORDER BY time DESC, os DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST) AS rn
       FROM feed_actions),
mr AS (SELECT user_id, os, gender, age, row_number() OVER (PARTITION BY user_id
        ORDER BY time DESC, os DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST) AS rn
       FROM message_actions),
pu AS (SELECT user_id FROM feed_actions UNION SELECT user_id FROM message_actions
       UNION SELECT reciever_id FROM message_actions),
profiles AS (
  SELECT pu.user_id,
         CASE WHEN f.user_id IS NOT NULL THEN f.os ELSE m.os END AS os,
         CASE WHEN f.user_id IS NOT NULL THEN f.gender ELSE m.gender END AS gender,
         CASE WHEN f.user_id IS NOT NULL THEN f.age ELSE m.age END AS age,
         CASE WHEN f.user_id IS NOT NULL THEN 'feed' WHEN m.user_id IS NOT NULL THEN 'messages' ELSE 'none' END
           AS profile_source
  FROM pu LEFT JOIN (SELECT * FROM fr WHERE rn = 1) f ON f.user_id = pu.user_id
          LEFT JOIN (SELECT * FROM mr WHERE rn = 1) m ON m.user_id = pu.user_id)
"""


def _activity_ctes(date_filter: str) -> str:
    """Feed counters, message counters and their null-safe full merge for dates matching
    ``date_filter`` (an expression over ``{d}``, the UTC date)."""
    return f"""
{PROFILES_CTE},
fd AS (SELECT {D} AS event_date, user_id, os, gender, age,
              CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
              CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
       FROM feed_actions WHERE {date_filter.format(d=D)} GROUP BY ALL),
msg AS (SELECT {D} AS event_date, user_id AS s, reciever_id AS r FROM message_actions
        WHERE {date_filter.format(d=D)}),
sent AS (SELECT event_date, s AS user_id, count(*) AS ms, count(DISTINCT r) AS us FROM msg GROUP BY 1, 2),
recv AS (SELECT event_date, r AS user_id, count(*) AS mr, count(DISTINCT s) AS ur FROM msg GROUP BY 1, 2),
mu AS (SELECT event_date, user_id FROM sent UNION SELECT event_date, user_id FROM recv),
md AS (SELECT mu.event_date, mu.user_id, p.os, p.gender, p.age,
              CAST(coalesce(recv.mr, 0) AS BIGINT) AS messages_received,
              CAST(coalesce(sent.ms, 0) AS BIGINT) AS messages_sent,
              CAST(coalesce(recv.ur, 0) AS BIGINT) AS users_received,
              CAST(coalesce(sent.us, 0) AS BIGINT) AS users_sent
       FROM mu LEFT JOIN sent ON sent.event_date = mu.event_date AND sent.user_id = mu.user_id
               LEFT JOIN recv ON recv.event_date = mu.event_date AND recv.user_id = mu.user_id
               LEFT JOIN profiles p ON p.user_id = mu.user_id),
activity AS (
  SELECT coalesce(fd.event_date, md.event_date) AS event_date, coalesce(fd.user_id, md.user_id) AS user_id,
         CASE WHEN fd.user_id IS NOT NULL THEN fd.os ELSE md.os END AS os,
         CASE WHEN fd.user_id IS NOT NULL THEN fd.gender ELSE md.gender END AS gender,
         CASE WHEN fd.user_id IS NOT NULL THEN fd.age ELSE md.age END AS age,
         coalesce(fd.views, 0) AS views, coalesce(fd.likes, 0) AS likes,
         coalesce(md.messages_received, 0) AS messages_received, coalesce(md.messages_sent, 0) AS messages_sent,
         coalesce(md.users_received, 0) AS users_received, coalesce(md.users_sent, 0) AS users_sent
  FROM fd FULL OUTER JOIN md
    ON fd.event_date = md.event_date AND fd.user_id = md.user_id AND fd.os IS NOT DISTINCT FROM md.os
   AND fd.gender IS NOT DISTINCT FROM md.gender AND fd.age IS NOT DISTINCT FROM md.age)
"""


def _slice_select(dim: str) -> str:
    sums = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in
                     ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"])
    return (f"SELECT event_date, '{dim}' AS dimension, coalesce(CAST({dim} AS VARCHAR), 'unknown') AS dimension_value, "
            f"{sums} FROM activity GROUP BY 1, 2, 3")


def _cube(date_filter: str) -> str:
    return f"WITH {_activity_ctes(date_filter)} " + " UNION ALL ".join(_slice_select(d) for d in ("os", "gender", "age"))


FEED_USER_DAILY_SQL = f"""
SELECT {D} AS event_date, user_id, os, gender, age,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions WHERE {D} = DATE '2024-06-20' GROUP BY ALL
"""

MESSAGE_ACTIVE_USERS_SQL = f"""
SELECT DISTINCT DATE '2024-06-20' AS event_date, u AS user_id FROM (
  SELECT user_id AS u FROM message_actions WHERE {D} = DATE '2024-06-20'
  UNION ALL SELECT reciever_id FROM message_actions WHERE {D} = DATE '2024-06-20')
"""

USER_PROFILES_SQL = f"WITH {PROFILES_CTE} SELECT * FROM profiles"

_DAY = "{d} = DATE '2024-06-20'"

MESSAGE_USER_DAILY_SQL = f"WITH {_activity_ctes(_DAY)} SELECT * FROM md"

USER_DAILY_ACTIVITY_SQL = f"WITH {_activity_ctes(_DAY)} SELECT * FROM activity"

DIMENSION_SLICE_AGE_SQL = f"WITH {_activity_ctes(_DAY)} {_slice_select('age')}"

DIMENSION_CUBE_SQL = _cube("{d} BETWEEN DATE '2024-05-27' AND DATE '2024-06-23'")

DAILY_DIMENSION_LOAD_SQL = f"""
SELECT * FROM dimension_loads WHERE event_date <> DATE '2024-05-28'
UNION ALL SELECT * FROM ({_cube("{d} = DATE '2024-05-28'")})
"""

CUBE_BACKFILL_SQL = f"""
SELECT * FROM dimension_loads WHERE event_date NOT IN (
  SELECT {D} FROM feed_actions UNION SELECT {D} FROM message_actions)
UNION ALL SELECT * FROM ({_cube("{d} IS NOT NULL")})
"""

EVENT_LOG_INGEST_SQL = f"""
SELECT 'feed' AS log, {D} AS event_date,
       CASE WHEN user_id IS NULL OR post_id IS NULL OR time IS NULL OR action IS NULL
                 OR action NOT IN ('view', 'like') THEN 'quarantined' ELSE 'valid' END AS status,
       count(*) AS rows
FROM feed_actions GROUP BY ALL
UNION ALL
SELECT 'messages', {D},
       CASE WHEN user_id IS NULL OR reciever_id IS NULL OR time IS NULL THEN 'quarantined' ELSE 'valid' END,
       count(*)
FROM message_actions GROUP BY ALL
"""

USER_PROFILE_SNAPSHOT_SQL = """
WITH rows AS (
    SELECT user_id, log, last_time, os, gender, age FROM profile_snapshot
    UNION ALL
    SELECT user_id, 'feed', time, os, gender, age FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-06-18 00:00:00+00' AND time < TIMESTAMPTZ '2024-06-21 00:00:00+00'
    UNION ALL
    SELECT user_id, 'messages', time, os, gender, age FROM message_actions
    WHERE time >= TIMESTAMPTZ '2024-06-18 00:00:00+00' AND time < TIMESTAMPTZ '2024-06-21 00:00:00+00'
)
SELECT user_id, log, last_time, os, gender, age FROM rows
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, log
    ORDER BY last_time DESC NULLS LAST, os DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST
) = 1
"""

LOG_QUALITY_AUDIT_SQL = f"""
WITH f AS (SELECT *, {D} AS d FROM feed_actions), m AS (SELECT *, {D} AS d FROM message_actions),
views AS (SELECT user_id, post_id, min(time) AS first_view FROM f WHERE action = 'view' GROUP BY 1, 2),
acting AS (SELECT user_id FROM f UNION SELECT user_id FROM m),
feed_days AS (
  SELECT d, count(*) AS total,
         count(*) FILTER (WHERE os IS NULL OR gender IS NULL OR age IS NULL OR country IS NULL OR source IS NULL) AS incomplete_profile,
         count(*) FILTER (WHERE action NOT IN ('view', 'like')) AS unknown_action,
         count(*) FILTER (WHERE action = 'like' AND (first_view IS NULL OR first_view > time)) AS like_without_view
  FROM f LEFT JOIN views USING (user_id, post_id) GROUP BY 1),
message_days AS (
  SELECT d, count(*) AS total,
         count(*) FILTER (WHERE os IS NULL OR gender IS NULL OR age IS NULL OR country IS NULL OR source IS NULL) AS incomplete_profile,
         count(*) FILTER (WHERE m.user_id = reciever_id) AS self_message,
         count(*) FILTER (WHERE a.user_id IS NULL) AS unknown_receiver
  FROM m LEFT JOIN acting a ON a.user_id = reciever_id GROUP BY 1),
feed_repeats AS (SELECT d, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM f) GROUP BY 1),
message_repeats AS (SELECT d, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM m) GROUP BY 1)
SELECT 'feed' AS log, d AS event_date, unnest(['repeated', 'incomplete_profile', 'unknown_action', 'like_without_view']) AS check_name,
       total, unnest([total - distinct_rows, incomplete_profile, unknown_action, like_without_view]) AS failing
FROM feed_days JOIN feed_repeats USING (d)
UNION ALL
SELECT 'messages', d, unnest(['repeated', 'incomplete_profile', 'self_message', 'unknown_receiver']),
       total, unnest([total - distinct_rows, incomplete_profile, self_message, unknown_receiver])
FROM message_days JOIN message_repeats USING (d)
"""
