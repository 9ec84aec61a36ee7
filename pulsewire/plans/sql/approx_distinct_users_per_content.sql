-- Distinct users per content item (the job's count is exact).
SELECT content_id, count(DISTINCT user_id) AS users_est
FROM engagement_events WHERE content_id IS NOT NULL AND user_id IS NOT NULL GROUP BY content_id
