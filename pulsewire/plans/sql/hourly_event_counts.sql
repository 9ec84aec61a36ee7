-- Events per UTC hour and event type.
SELECT date_trunc('hour', event_ts) AS hour_start, event_type, count(*) AS events,
       count(duration_ms) AS with_duration
FROM engagement_events GROUP BY ALL
