-- Sessions end where a user's next event is more than 1,800 seconds later.
WITH gaps AS (
  SELECT *, CASE WHEN event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) <= INTERVAL 1800 SECOND
                 THEN 0 ELSE 1 END AS fresh
  FROM engagement_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(DISTINCT content_id) AS contents, sum(duration_ms)::DOUBLE / 1000 AS seconds
FROM numbered GROUP BY user_id, session
