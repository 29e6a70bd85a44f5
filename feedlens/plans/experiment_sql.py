"""Reference SQL (DuckDB dialect) for the experiment jobs over the week 2024-06-10..16."""

D = "CAST(time AT TIME ZONE 'UTC' AS DATE)"
WEEK = "BETWEEN DATE '2024-06-10' AND DATE '2024-06-16'"


def units(groups: str) -> str:
    return f"""SELECT exp_group, user_id, CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'view') END AS ctr
FROM feed_actions WHERE {D} {WEEK} AND exp_group IN ({groups}) GROUP BY 1, 2"""


USER_CTR_SQL = units("0, 1, 2, 3")

GROUP_SIZES_SQL = f"""SELECT exp_group, count(*) AS users, count(*) FILTER (WHERE views > 0) AS users_with_views
FROM ({units("0, 1, 2, 3")}) GROUP BY 1"""

GLOBAL_CTR_SQL = f"""SELECT exp_group, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes) / sum(views) END AS global_ctr
FROM ({units("0, 1, 2, 3")}) GROUP BY 1"""

SMOOTHED_CTR_SQL = f"""WITH u AS ({units("1, 2")}),
g AS (SELECT exp_group, CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes) / sum(views) END AS g FROM u GROUP BY 1)
SELECT exp_group, user_id, likes, views, (likes + 5 * g) / (views + 5) AS smoothed_ctr FROM u JOIN g USING (exp_group)"""

LINEARIZED_LIKES_SQL = f"""WITH u AS ({units("0, 3")}),
g AS (SELECT sum(likes) / sum(views) AS g FROM u WHERE exp_group = 0)
SELECT exp_group, user_id, likes, views, likes - g * views AS linearized_likes FROM u, g"""

CTR_HISTOGRAM_SQL = f"""WITH v AS (SELECT exp_group, ctr FROM ({units("1, 2")}) WHERE ctr IS NOT NULL),
e AS (SELECT min(ctr) AS lo, max(ctr) AS hi FROM v),
b AS (SELECT exp_group, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((ctr - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) END AS bin
      FROM v, e),
c AS (SELECT exp_group, bin, count(*) AS n FROM b GROUP BY 1, 2),
spine AS (SELECT g.exp_group, CAST(unnest(generate_series(1, CASE WHEN hi = lo THEN 1 ELSE 50 END)) AS INTEGER) AS bin, lo, hi
          FROM (SELECT DISTINCT exp_group FROM v) g, e)
SELECT s.exp_group, s.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (s.bin - 1) * (hi - lo) / 50 END AS bin_low,
       CASE WHEN hi = lo THEN hi ELSE lo + s.bin * (hi - lo) / 50 END AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS users
FROM spine s LEFT JOIN c ON c.exp_group = s.exp_group AND c.bin = s.bin"""

EXPERIMENT_DAILY_CTR_SQL = f"""SELECT {D} AS date, exp_group, count(DISTINCT user_id) AS users,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'view') END AS global_ctr
FROM feed_actions WHERE {D} {WEEK} AND exp_group IN (0, 1, 2, 3) GROUP BY 1, 2"""

AA_UNITS = units("2, 3").replace(WEEK, "BETWEEN DATE '2024-06-03' AND DATE '2024-06-09'")

EXPERIMENT_DISTRIBUTIONS_SQL = f"""
WITH u AS ({units("0, 1, 2, 3")}), aa AS ({AA_UNITS}),
g AS (SELECT exp_group, CASE WHEN sum(views) > 0 THEN sum(likes) / sum(views) END AS g FROM u GROUP BY 1),
v AS (
  SELECT 'aa_ctr' AS chart, -1 AS scale, exp_group, ctr AS x FROM aa WHERE ctr IS NOT NULL
  UNION ALL SELECT 'smoothed_ctr', exp_group, exp_group, (likes + 5 * g) / (views + 5) FROM u JOIN g USING (exp_group)
            WHERE exp_group IN (1, 2) AND g IS NOT NULL
  UNION ALL SELECT 'linearized_0_3', -1, u.exp_group, likes - g * views FROM u JOIN g ON g.exp_group = 0
            WHERE u.exp_group IN (0, 3) AND g IS NOT NULL
  UNION ALL SELECT 'linearized_1_2', -1, u.exp_group, likes - g * views FROM u JOIN g ON g.exp_group = 1
            WHERE u.exp_group IN (1, 2) AND g IS NOT NULL),
s AS (SELECT chart, scale, min(x) AS lo, max(x) AS hi, count(*) AS n, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v GROUP BY 1, 2),
e AS (SELECT chart, scale, lo, hi, CAST(CASE WHEN lo = hi THEN 1 WHEN chart <> 'aa_ctr' THEN 50
             ELSE ceil(greatest(log2(n) + 1, CASE WHEN iqr > 0 THEN (hi - lo) * cbrt(n) / (2 * iqr) ELSE 0 END) - 1e-9) END AS INTEGER) AS bins FROM s),
c AS (SELECT chart, scale, exp_group, count(*) AS users,
             CASE WHEN lo = hi THEN 1 ELSE least(CAST(floor((x - lo + 1e-9) / ((hi - lo) / bins)) AS INTEGER) + 1, bins) END AS bin
      FROM v JOIN e USING (chart, scale) GROUP BY ALL),
every AS (SELECT DISTINCT chart, scale, exp_group, lo, hi, bins FROM v JOIN e USING (chart, scale)),
spine AS (SELECT *, CAST(unnest(generate_series(1, bins)) AS INTEGER) AS bin FROM every)
SELECT chart, exp_group, bin, lo + (bin - 1) * (hi - lo) / bins AS bin_low, lo + bin * (hi - lo) / bins AS bin_high, coalesce(users, 0) AS users
FROM spine LEFT JOIN c USING (chart, scale, exp_group, bin)
"""

# All columns but the p-value, for which DuckDB has no distribution function.
SEGMENT_RATES_SQL = f"""
WITH r AS (SELECT * FROM feed_actions WHERE {D} {WEEK} AND exp_group IN (1, 2)),
u AS (SELECT exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views FROM r GROUP BY 1, 2),
p AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY exp_group, user_id ORDER BY time, os DESC NULLS LAST, gender DESC NULLS LAST,
        age DESC NULLS LAST, country DESC NULLS LAST, source DESC NULLS LAST) = 1),
s AS (SELECT exp_group, likes, views, unnest(['os', 'gender', 'age', 'country', 'source']) AS dimension,
             coalesce(unnest([os, CAST(gender AS VARCHAR), CAST(age AS VARCHAR), country, source]), 'unknown') AS dimension_value
      FROM u JOIN p USING (exp_group, user_id)),
c AS (SELECT dimension, dimension_value, count(*) FILTER (WHERE exp_group = 1) AS control_users, count(*) FILTER (WHERE exp_group = 2) AS treatment_users,
             sum(likes) FILTER (WHERE exp_group = 1) / nullif(sum(views) FILTER (WHERE exp_group = 1), 0) AS control_ctr,
             sum(likes) FILTER (WHERE exp_group = 2) / nullif(sum(views) FILTER (WHERE exp_group = 2), 0) AS treatment_ctr FROM s GROUP BY 1, 2)
SELECT *, 100 * (treatment_ctr / nullif(control_ctr, 0) - 1) AS lift_pct FROM c
"""

# All columns but the p-values.
PRIOR_ADJUSTED_SQL = f"""
WITH u AS ({units("0, 1, 2, 3")}), b AS ({units("0, 1, 2, 3").replace(WEEK, "BETWEEN DATE '2024-05-27' AND DATE '2024-06-09'")}),
p(control, treatment) AS (VALUES (0, 3), (1, 2)),
g AS (SELECT exp_group AS control, sum(likes) / nullif(sum(views), 0) AS g FROM u GROUP BY 1),
h AS (SELECT exp_group AS control, sum(likes) / nullif(sum(views), 0) AS h FROM b GROUP BY 1),
v AS (SELECT control, treatment, u.exp_group = control AS c, u.likes - g * u.views AS y, coalesce(b.likes - h * b.views, 0) AS x
      FROM p JOIN u ON u.exp_group IN (control, treatment) LEFT JOIN g USING (control) LEFT JOIN h USING (control) LEFT JOIN b USING (exp_group, user_id)),
t AS (SELECT control, treatment, avg(x) AS m, CASE WHEN var_samp(x) < 1e-12 THEN 0 ELSE covar_samp(x, y) / var_samp(x) END AS theta FROM v GROUP BY 1, 2),
a AS (SELECT *, y - theta * (x - m) AS z FROM v JOIN t USING (control, treatment))
SELECT control, treatment, count(*) FILTER (WHERE c) AS control_n, count(*) FILTER (WHERE NOT c) AS treatment_n, any_value(theta) AS theta,
       avg(y) FILTER (WHERE NOT c) - avg(y) FILTER (WHERE c) AS effect, avg(z) FILTER (WHERE NOT c) - avg(z) FILTER (WHERE c) AS adjusted_effect,
       var_samp(z) / var_samp(y) AS variance_ratio FROM a GROUP BY 1, 2
"""
