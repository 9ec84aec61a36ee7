-- Enriched events that consumed more than the whole content.
SELECT id, content_id, event_type, engagement_seconds, engagement_pct, length_seconds
FROM (SELECT e.id, e.content_id, e.user_id, e.event_type, e.event_ts, e.device, round((e.duration_ms::DOUBLE / 1000)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS engagement_seconds, CASE WHEN c.length_seconds <> 0 THEN round(((e.duration_ms::DOUBLE / 1000) / c.length_seconds)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE END AS engagement_pct, c.content_type, c.length_seconds FROM engagement_events e LEFT JOIN content c ON e.content_id = c.id)
WHERE engagement_pct > 1.0
