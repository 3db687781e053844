-- Users per channel with a click, a download from the first click on, and an install from that download on.
WITH c AS (
    SELECT channel, user_id, min(event_ms) AS t FROM marketing_events WHERE behavior = 'CLICK' GROUP BY ALL
), d AS (
    SELECT c.channel, c.user_id, min(m.event_ms) AS t FROM c LEFT JOIN marketing_events m
    ON m.channel IS NOT DISTINCT FROM c.channel AND m.user_id = c.user_id AND m.behavior = 'DOWNLOAD' AND m.event_ms >= c.t
    GROUP BY ALL
)
SELECT channel, count(*) AS clicked, count(t) AS downloaded, count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM marketing_events m WHERE m.channel IS NOT DISTINCT FROM d.channel AND m.user_id = d.user_id
           AND m.behavior = 'INSTALL' AND m.event_ms >= d.t)) AS installed
FROM d GROUP BY channel
