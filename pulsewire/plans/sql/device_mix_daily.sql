-- Events and distinct users per UTC day and device.
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, device, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM engagement_events GROUP BY ALL
