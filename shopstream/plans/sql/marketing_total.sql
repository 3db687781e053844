-- All non-uninstall events per 1-hour window sliding by 10 seconds, labelled as a total.
SELECT make_timestamp(k * 10000000) AS window_start, make_timestamp(k * 10000000 + 3600000000) AS window_end,
       'app marketing' AS channel, 'total' AS behavior, count(*)::BIGINT AS events
FROM (SELECT floor(event_ms / 10000)::BIGINT - o AS k FROM (SELECT user_id, behavior, channel, event_ms FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL') CROSS JOIN range(0, 360) AS r(o))
GROUP BY k
