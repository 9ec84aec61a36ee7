-- One row per submitted catalogue row and failed rule.
SELECT load_id, submitted_at, slug, rule FROM (
  SELECT load_id, submitted_at, slug, 'slug_null' AS rule FROM content_staging WHERE slug IS NULL
  UNION ALL SELECT load_id, submitted_at, slug, 'title_null' FROM content_staging WHERE title IS NULL
  UNION ALL SELECT load_id, submitted_at, slug, 'content_type_invalid' FROM content_staging
    WHERE content_type IS NOT NULL AND content_type NOT IN ('podcast', 'video', 'newsletter')
  UNION ALL SELECT load_id, submitted_at, slug, 'id_not_uuid' FROM content_staging
    WHERE id IS NOT NULL AND NOT regexp_full_match(id, '^(\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})$')
)
