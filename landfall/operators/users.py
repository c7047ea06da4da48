"""User activity over landed rows: daily actives, retention cohorts, user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.actions import valid_id


def active_rows(landed: DataFrame) -> DataFrame:
    """Rows that count as user activity: a day, a non-negative time and a valid user."""
    return landed.filter(
        F.col("dt").isNotNull() & (F.col("action_time_ms") >= 0) & valid_id(F.col("user_id"))
    )


def daily_active_users(landed: DataFrame) -> DataFrame:
    """Per day: distinct users, actions, and the most actions of one user.

    Two-step aggregate: (dt, user) counts first, so a hot user is combined
    map-side and never lands whole in one task.
    """
    per_user = active_rows(landed).groupBy("dt", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("dt").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("n").alias("actions"),
        F.max("n").alias("top_user_actions"),
    )


def approx_daily_active_users(landed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per day: HyperLogLog++ estimate of distinct users (relative std. error ``rsd``) and exact actions."""
    return active_rows(landed).groupBy("dt").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.count(F.lit(1)).alias("actions"),
    )


def user_retention_cohorts(landed: DataFrame, days: int = 7) -> DataFrame:
    """Day-N retention (N = 0..``days``) of users grouped by their first active day."""
    user_days = active_rows(landed).select("user_id", F.to_date("dt").alias("day")).distinct()
    cohorts = user_days.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    offsets = (
        user_days.join(cohorts, "user_id")
        .select("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .filter(F.col("day_offset").between(0, days))
        .groupBy("cohort_day", "day_offset")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    sizes = cohorts.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = sizes.select(
        "cohort_day", "cohort_users", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day_offset")
    )
    out = grid.join(offsets, ["cohort_day", "day_offset"], "left")
    users = F.coalesce(F.col("users"), F.lit(0)).cast("bigint")
    return out.select(
        F.date_format("cohort_day", "yyyy-MM-dd").alias("cohort_dt"),
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_users",
        users.alias("users"),
        (users / F.col("cohort_users")).alias("retention"),
    )


def user_action_profile(landed: DataFrame) -> DataFrame:
    """Per valid user: actions, sessions, active days, first / last activity and top city."""
    users = landed.filter(valid_id(F.col("user_id")))
    ms = F.when(F.col("action_time_ms") >= 0, F.col("action_time_ms"))
    base = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("action_time_ms") >= 0, F.col("dt"))).alias("active_days"),
        F.min(ms).alias("first_ms"),
        F.max(ms).alias("last_ms"),
    )
    # Most frequent city: (user, city) counts, then the largest (count, -city) per user.
    city_counts = (
        users.filter(valid_id(F.col("city_id")))
        .groupBy("user_id", "city_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top_city = city_counts.groupBy("user_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("city_id")).alias("neg"))).alias("best")
    )
    return base.join(top_city, "user_id", "left").select(
        "user_id",
        "actions",
        "sessions",
        "active_days",
        "first_ms",
        "last_ms",
        (-F.col("best.neg")).cast("int").alias("top_city_id"),
    )


def detect_crawler_users(landed: DataFrame, min_hours_of_day: int = 20, min_daily_actions: int = 30) -> DataFrame:
    """Accounts that behave like crawlers, with the figures that gave them away.

    People sleep: over several days an account that acts in nearly every hour of the
    day, and often on each active day, is not one person. Bursts of a busy shopper and
    a regular visitor's few actions a day each miss one of the two conditions.
    """
    hours = landed.filter(valid_id(F.col("user_id")) & F.col("dt").isNotNull()).groupBy("user_id", "dt", "hr").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("pay_category_ids").isNotNull()).alias("pays")
    )
    users = hours.groupBy("user_id").agg(
        F.sum("actions").alias("actions"),
        F.count_distinct("dt").alias("days"),
        F.count_distinct("hr").alias("hours_of_day"),
        F.max("actions").alias("busiest_hour"),
        F.sum("pays").alias("pays"),
    )
    return users.filter(
        (F.col("hours_of_day") >= min_hours_of_day) & (F.col("actions") >= min_daily_actions * F.col("days"))
    )


# --- reference SQL (DuckDB) over a view ``landed`` of landed rows -----------------------

_ACTIVE_SQL = "SELECT * FROM landed WHERE dt IS NOT NULL AND action_time_ms >= 0 AND user_id <> -1"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT dt, count(*) AS users, sum(n) AS actions, max(n) AS top_user_actions
FROM (SELECT dt, user_id, count(*) AS n FROM ({_ACTIVE_SQL}) GROUP BY 1, 2) GROUP BY dt
"""

USER_RETENTION_COHORTS_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, CAST(dt AS DATE) AS day FROM ({_ACTIVE_SQL})),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM cohorts GROUP BY 1),
grid AS (SELECT cohort_day, cohort_users, CAST(o AS INTEGER) AS day_offset FROM sizes, range(0, 8) t(o)),
hits AS (SELECT c.cohort_day, CAST(d.day - c.cohort_day AS INTEGER) AS day_offset, count(*) AS users
         FROM days d JOIN cohorts c USING (user_id) GROUP BY 1, 2)
SELECT strftime(g.cohort_day, '%Y-%m-%d') AS cohort_dt, g.day_offset, g.cohort_users,
       coalesce(h.users, 0) AS users, coalesce(h.users, 0) / g.cohort_users AS retention
FROM grid g LEFT JOIN hits h USING (cohort_day, day_offset)
"""

USER_ACTION_PROFILE_SQL = """
WITH u AS (SELECT * FROM landed WHERE user_id <> -1),
base AS (
  SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions,
         count(DISTINCT dt) FILTER (WHERE action_time_ms >= 0) AS active_days,
         min(action_time_ms) FILTER (WHERE action_time_ms >= 0) AS first_ms,
         max(action_time_ms) FILTER (WHERE action_time_ms >= 0) AS last_ms
  FROM u GROUP BY user_id),
cities AS (
  SELECT user_id, city_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city_id) AS r
  FROM u WHERE city_id <> -1 GROUP BY user_id, city_id)
SELECT b.user_id, b.actions, b.sessions, b.active_days, b.first_ms, b.last_ms, c.city_id AS top_city_id
FROM base b LEFT JOIN cities c ON b.user_id = c.user_id AND c.r = 1
"""

DETECT_CRAWLER_USERS_SQL = """
SELECT user_id, count(*) AS actions, count(DISTINCT dt) AS days, count(DISTINCT hr) AS hours_of_day,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM landed h WHERE h.user_id = l.user_id AND dt IS NOT NULL GROUP BY dt, hr))
         AS busiest_hour,
       count(pay_category_ids) AS pays
FROM landed l WHERE user_id IS NOT NULL AND user_id <> -1 AND dt IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT hr) >= 20 AND count(*) >= 30 * count(DISTINCT dt)
"""
