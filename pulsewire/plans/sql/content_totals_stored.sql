-- Count and newest event time per content item.
SELECT content_id, count(*) AS total, max(event_ts) AS last_event_ts
FROM engagement_events WHERE content_id IS NOT NULL GROUP BY content_id
