-- Counts the users at every instant at which someone starts; a peak is always reached at one.
WITH spans AS (
  SELECT DISTINCT content_id, user_id, event_ts AS stop, event_ts - to_milliseconds(duration_ms) AS start
  FROM engagement_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND duration_ms > 0),
counts AS (
  SELECT t.content_id, t.start, count(DISTINCT s.user_id) AS users
  FROM (SELECT DISTINCT content_id, start FROM spans WHERE content_id IS NOT NULL) t
  JOIN spans s ON s.content_id = t.content_id AND s.start <= t.start AND t.start < s.stop GROUP BY ALL
  UNION ALL
  SELECT NULL, t.start, count(DISTINCT s.user_id)
  FROM (SELECT DISTINCT start FROM spans) t JOIN spans s ON s.start <= t.start AND t.start < s.stop GROUP BY ALL)
SELECT content_id, users AS peak_users, start AS peak_start FROM counts
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY users DESC, start) = 1
