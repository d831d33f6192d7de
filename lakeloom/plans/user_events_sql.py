"""SQL stating the expected results of the user-event jobs, written for DuckDB over the view
``events``."""

USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS opens FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events FROM numbered GROUP BY user_id, session
"""

PURCHASE_LAST_TOUCH_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT p.event_id, p.user_id, p.ts, t.event_id AS touch_id, t.event_type AS touch_type, t.ts AS touch_ts
FROM (SELECT DISTINCT event_id, user_id, ts FROM e WHERE event_type = 'purchase') p
LEFT JOIN LATERAL (SELECT event_id, event_type, ts FROM e WHERE e.user_id = p.user_id AND e.ts < p.ts AND event_type IN ('view', 'click')
                   ORDER BY ts DESC, event_id DESC, event_type DESC LIMIT 1) t ON true
"""

ACTIVE_USERS_EXACT_SQL = """
WITH e AS (SELECT DISTINCT ts::DATE AS day, user_id FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
dates AS (SELECT unnest(generate_series((SELECT min(day) FROM e), (SELECT max(day) FROM e), INTERVAL 1 DAY))::DATE AS date)
SELECT date, count(DISTINCT CASE WHEN day = date THEN user_id END) AS users_1d,
       count(DISTINCT CASE WHEN day > date - 7 THEN user_id END) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM dates LEFT JOIN e ON day BETWEEN date - 27 AND date GROUP BY date
"""
