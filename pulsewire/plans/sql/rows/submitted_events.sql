-- The events that the bulk load appends, without the ids it gives them;
-- the load time is the latest submission time.
WITH v AS (
  SELECT * FROM event_staging
  WHERE (event_type IS NULL OR event_type IN ('play', 'pause', 'finish', 'click'))
    AND (content_id IS NULL OR (regexp_full_match(content_id, '^(\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})$')
         AND lower(replace(replace(content_id, '{', ''), '}', '')) IN (SELECT id FROM content)))
    AND (raw_payload IS NULL OR json_valid(raw_payload))
)
SELECT lower(replace(replace(content_id, '{', ''), '}', '')) AS content_id, user_id, event_type,
       coalesce(event_ts, (SELECT max(submitted_at) FROM event_staging)) AS event_ts,
       duration_ms, device, raw_payload
FROM v
