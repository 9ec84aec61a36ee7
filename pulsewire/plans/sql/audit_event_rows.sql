-- One row per submitted event and failed rule.
SELECT load_id, submitted_at, content_id, event_type, rule FROM (
  SELECT load_id, submitted_at, content_id, event_type, 'event_type_invalid' AS rule FROM event_staging
    WHERE event_type IS NOT NULL AND event_type NOT IN ('play', 'pause', 'finish', 'click')
  UNION ALL SELECT load_id, submitted_at, content_id, event_type, 'content_id_not_uuid' FROM event_staging
    WHERE content_id IS NOT NULL AND NOT regexp_full_match(content_id, '^(\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})$')
  UNION ALL SELECT load_id, submitted_at, content_id, event_type, 'raw_payload_not_json' FROM event_staging
    WHERE raw_payload IS NOT NULL AND NOT json_valid(raw_payload)
)
