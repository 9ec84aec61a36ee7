-- Slugs found more than once across the catalogue and the distinct submitted rows.
WITH c AS (SELECT slug, count(*) AS n FROM content WHERE slug IS NOT NULL GROUP BY slug),
     s AS (SELECT slug, count(*) AS n FROM (SELECT DISTINCT * FROM content_staging) WHERE slug IS NOT NULL GROUP BY slug)
SELECT coalesce(c.slug, s.slug) AS slug, coalesce(c.n, 0) > 0 AS in_content, coalesce(s.n, 0) AS staged,
       coalesce(c.n, 0) + coalesce(s.n, 0) AS occurrences
FROM c FULL JOIN s ON c.slug = s.slug
WHERE coalesce(c.n, 0) + coalesce(s.n, 0) > 1
