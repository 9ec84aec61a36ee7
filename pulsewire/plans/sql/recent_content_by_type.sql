-- Catalogue rows published in the minute before the newest publish time, per type.
SELECT content_type, count(*) AS inserted_now FROM content
WHERE publish_ts > (SELECT max(publish_ts) FROM content) - INTERVAL 1 MINUTE
GROUP BY content_type ORDER BY content_type NULLS LAST
