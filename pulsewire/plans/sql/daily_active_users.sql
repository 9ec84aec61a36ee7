-- Distinct users and events per UTC day.
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, count(DISTINCT user_id) AS users,
       count(*) AS events
FROM engagement_events GROUP BY ALL
