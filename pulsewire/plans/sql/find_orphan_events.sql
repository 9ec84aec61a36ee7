-- Events whose content id names no catalogue row.
SELECT e.id, e.content_id FROM engagement_events e
WHERE e.content_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM content c WHERE c.id = e.content_id)
