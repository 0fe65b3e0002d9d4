"""Reference SQL (DuckDB dialect) for the activity jobs.

Each constant states, over the raw tables registered as views under their own
names, what one job returns.  The test suite compares them with the Spark jobs.
"""

# One row per event id; push events; the distinct allowlist entries.
EVENTS_CTE = """
WITH ev AS (
  SELECT id, any_value(type) AS type, any_value(actor.id) AS actor_id, any_value(actor.login) AS login,
    any_value(repo.id) AS repo_id, any_value(repo.name) AS repo_name, any_value(payload.size) AS size,
    any_value(payload.commits) AS commits, any_value(created_at) AS created_at
  FROM gh_events GROUP BY id
), pushes AS (
  SELECT * FROM ev WHERE type = 'PushEvent'
), allow AS (
  SELECT DISTINCT login FROM staff_logins WHERE login IS NOT NULL
), push_counts AS (
  SELECT login, count(*) AS push_count FROM pushes GROUP BY login
)
"""

SCAN_ALLOWLIST_SQL = EVENTS_CTE + "SELECT login FROM allow"

FILTER_EVENT_TYPE_SQL = EVENTS_CTE + "SELECT id, login, repo_name, created_at FROM pushes"

PREVIEW_ROWS_SQL = EVENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(id AS BIGINT) NULLS LAST, id) AS INTEGER) AS position,
  id, login, repo_name, created_at
FROM pushes ORDER BY TRY_CAST(id AS BIGINT) NULLS LAST, id LIMIT 10"""

COUNT_BY_NESTED_FIELD_SQL = EVENTS_CTE + "SELECT * FROM push_counts"

SORT_BY_COUNT_DESC_SQL = EVENTS_CTE + """
SELECT row_number() OVER (ORDER BY push_count DESC, login NULLS LAST) AS position, login, push_count
FROM push_counts"""

TOP_N_SQL = EVENTS_CTE + """
SELECT row_number() OVER (ORDER BY push_count DESC, login NULLS LAST) AS position, login, push_count
FROM push_counts ORDER BY position LIMIT 10"""

ALLOWLIST_SEMI_JOIN_SQL = EVENTS_CTE + """
SELECT login, push_count FROM push_counts WHERE login IN (SELECT login FROM allow)"""

ALLOWLISTED_LEADERBOARD_SQL = EVENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY push_count DESC, login) AS INTEGER) AS position, login, push_count
FROM push_counts WHERE login IN (SELECT login FROM allow)
ORDER BY position LIMIT 10"""

LEADERBOARD_BY_EVENT_TYPE_SQL = EVENTS_CTE + """
SELECT type, position, login, event_count FROM (
  SELECT type, login, count(*) AS event_count,
    CAST(row_number() OVER (PARTITION BY type ORDER BY count(*) DESC, login) AS INTEGER) AS position
  FROM ev WHERE login IN (SELECT login FROM allow) GROUP BY type, login
) WHERE position <= 10"""

SORT_BY_KEY_SQL = EVENTS_CTE + """
SELECT row_number() OVER (ORDER BY type) AS position, type, count(*) AS event_count
FROM ev GROUP BY type"""

HOURLY_PUSH_COUNTS_SQL = EVENTS_CTE + """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS push_events, count(DISTINCT login) AS distinct_pushers,
  CAST(coalesce(sum(size), 0) AS BIGINT) AS commits
FROM pushes GROUP BY 1"""

REPO_PUSH_LEADERBOARD_SQL = EVENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY commits DESC, repo_id) AS INTEGER) AS position, * FROM (
  SELECT repo_id, min(repo_name) AS repo_name, CAST(coalesce(sum(size), 0) AS BIGINT) AS commits,
    count(*) AS push_events
  FROM pushes GROUP BY repo_id)
ORDER BY position LIMIT 10"""

STAFF_ACTIVITY_SHARE_SQL = EVENTS_CTE + """
SELECT type, count(*) AS events, count(a.login) AS staff_events,
  CAST(count(a.login) AS DOUBLE) / count(*) AS staff_share, count(DISTINCT a.login) AS staff_actors
FROM ev LEFT JOIN allow a ON a.login = ev.login GROUP BY type"""

ALLOWLIST_UNMATCHED_SQL = EVENTS_CTE + """
, logins AS (SELECT DISTINCT actor.login AS login FROM gh_events WHERE actor.login IS NOT NULL)
SELECT a.login,
  EXISTS (SELECT 1 FROM logins l
          WHERE lower(regexp_replace(l.login, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(a.login, '^\\s+|\\s+$', '', 'g')))
    AS near_match
FROM allow a WHERE a.login NOT IN (SELECT login FROM logins)"""

COMMIT_COUNTS_BY_AUTHOR_SQL = EVENTS_CTE + """
, entries AS (SELECT login, repo_id, unnest(commits) AS c FROM pushes)
SELECT c.author.email AS email, count(*) AS commits,
  CAST(coalesce(sum(CAST(c."distinct" AS BIGINT)), 0) AS BIGINT) AS distinct_commits,
  count(DISTINCT repo_id) AS repos, count(DISTINCT login) AS pushers
FROM entries GROUP BY 1"""

DISTINCT_PUSHERS_BY_REPO_SQL = EVENTS_CTE + """
SELECT repo_id, count(DISTINCT login) AS distinct_pushers, count(*) AS push_events FROM pushes GROUP BY repo_id"""

REPO_ACTIVITY_SUMMARY_SQL = EVENTS_CTE + """
SELECT repo_id, count(*) AS events, CAST(sum(CAST(type = 'PushEvent' AS BIGINT)) AS BIGINT) AS push_events,
  count(DISTINCT actor_id) AS distinct_actors,
  CAST(coalesce(sum(CASE WHEN type = 'PushEvent' THEN size END), 0) AS BIGINT) AS commits,
  min(created_at) AS first_at, max(created_at) AS last_at
FROM ev GROUP BY repo_id"""

ACTOR_DAILY_ACTIVITY_SQL = EVENTS_CTE + """
SELECT actor_id, CAST(created_at AS DATE) AS day, count(*) AS events,
  CAST(sum(CAST(type = 'PushEvent' AS BIGINT)) AS BIGINT) AS push_events, count(DISTINCT repo_id) AS repos
FROM ev GROUP BY 1, 2"""

TRUNCATED_PUSH_COMMITS_SQL = EVENTS_CTE + """
SELECT repo_id, count(*) AS truncated_events, CAST(sum(size - coalesce(len(commits), 0)) AS BIGINT) AS missing_commits
FROM pushes WHERE size > coalesce(len(commits), 0) GROUP BY repo_id"""

KEY_SKEW_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, login NULLS LAST) AS INTEGER) AS position,
  login, row_count, CAST(row_count AS DOUBLE) / (SELECT count(*) FROM gh_events) AS share
FROM (SELECT actor.login AS login, count(*) AS row_count FROM gh_events GROUP BY 1)
ORDER BY position LIMIT 10"""

COMBINE_BY_KEY_SQL = EVENTS_CTE + """
SELECT repo_id, list_sort(list(size) FILTER (WHERE size IS NOT NULL)) AS sizes FROM pushes GROUP BY repo_id"""

AGGREGATE_BY_KEY_SQL = EVENTS_CTE + """
SELECT actor_id, list_sort(list(repo_id)) AS repo_ids FROM pushes GROUP BY actor_id"""

ZIP_BY_POSITION_SQL = EVENTS_CTE + """
, a AS (SELECT row_number() OVER (ORDER BY TRY_CAST(id AS BIGINT) NULLS LAST, id) - 1 AS position, type FROM ev),
d AS (SELECT row_number() OVER (ORDER BY TRY_CAST(id AS BIGINT) DESC NULLS FIRST, id DESC) - 1 AS position, login FROM ev)
SELECT a.position, a.type AS left_type, d.login AS right_login FROM a JOIN d USING (position)"""

EVEN_PARTITION_SQL = EVENTS_CTE + """
, p AS (SELECT id, row_number() OVER (ORDER BY TRY_CAST(id AS BIGINT) NULLS LAST, id) - 1 AS position,
        count(*) OVER () AS n FROM ev)
SELECT id, position, CAST(floor(((position + 1) * 4 - 1) / n) AS INTEGER) AS partition_id FROM p"""


ARCHIVE_DUPLICATE_REPORT_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS stored_rows, count(DISTINCT id) AS distinct_events,
  count(*) - count(DISTINCT id) AS repeated_rows
FROM gh_events GROUP BY 1"""

LATE_EVENT_REPORT_SQL = EVENTS_CTE + """
, arrived AS (
  SELECT created_at, received_at FROM ev
  JOIN (SELECT event_id, min(received_at) AS received_at FROM event_receipts GROUP BY event_id) r ON r.event_id = ev.id
), lags AS (
  SELECT created_at, epoch_us(max(created_at) OVER (
    ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(created_at) AS lag
  FROM arrived
)
SELECT date_trunc('hour', created_at) AS hour, count(*) AS events, count(*) FILTER (lag > 3600000000) AS late_events,
  max(lag) FILTER (lag > 3600000000) // 1000000 AS max_lag_seconds
FROM lags GROUP BY 1
"""

ACTOR_SESSIONS_SQL = EVENTS_CTE + """, marked AS (
  SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE, true) AS begins
  FROM ev WHERE actor_id IS NOT NULL WINDOW w AS (PARTITION BY actor_id ORDER BY created_at, id)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY actor_id ORDER BY created_at, id) AS session FROM marked
)
SELECT actor_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS events,
  count(*) FILTER (type = 'PushEvent') AS push_events, count(DISTINCT repo_id) AS repos
FROM numbered GROUP BY actor_id, session"""

ROLLING_ACTIVE_ACTORS_SQL = EVENTS_CTE + """, hours AS (
  SELECT unnest(generate_series(min(date_trunc('hour', created_at)), max(date_trunc('hour', created_at)), INTERVAL 1 HOUR)) AS hour
  FROM ev
), active AS (
  SELECT date_trunc('hour', created_at) AS hour, actor_id, count(*) AS n FROM ev GROUP BY ALL
)
SELECT h.hour, CAST(coalesce(sum(a.n) FILTER (a.hour = h.hour), 0) AS BIGINT) AS events,
  count(DISTINCT a.actor_id) FILTER (a.hour = h.hour) AS actors, count(DISTINCT a.actor_id) AS day_actors
FROM hours h LEFT JOIN active a ON a.hour <= h.hour AND a.hour > h.hour - INTERVAL 24 HOUR
GROUP BY h.hour"""

STREAM_DELIVERY_LOG_SQL = EVENTS_CTE + """, receipts AS (
  SELECT event_id, count(DISTINCT receipt_id) AS deliveries, min(received_at) AS first_received_at
  FROM event_receipts GROUP BY event_id
)
SELECT coalesce(event_id, id) AS event_id,
  CASE WHEN id IS NULL THEN 'lost' WHEN event_id IS NULL THEN 'no_receipt' ELSE 'stored' END AS status,
  created_at, first_received_at, coalesce(deliveries, 0) AS deliveries,
  CAST(trunc((epoch_us(first_received_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM ev FULL JOIN receipts ON id = event_id"""
