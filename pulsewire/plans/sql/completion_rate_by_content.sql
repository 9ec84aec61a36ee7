-- Plays, finishes and finishes per play, per content item.
SELECT content_id, count(*) FILTER (WHERE event_type = 'play') AS plays,
       count(*) FILTER (WHERE event_type = 'finish') AS finishes,
       CASE WHEN count(*) FILTER (WHERE event_type = 'play') > 0
            THEN (count(*) FILTER (WHERE event_type = 'finish'))::DOUBLE
                 / count(*) FILTER (WHERE event_type = 'play') END AS finish_rate
FROM engagement_events WHERE content_id IS NOT NULL GROUP BY content_id
