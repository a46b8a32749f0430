-- uses: lookup_events
WITH marked AS (
  SELECT *, event_time > INTERVAL 1800 SECOND
    + lag(event_time) OVER (PARTITION BY client ORDER BY event_time) AS follows_pause
  FROM lookup_events
), numbered AS (
  SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY client ORDER BY event_time) AS pauses
  FROM marked
)
SELECT client, min(event_time) AS session_start, max(event_time) AS session_end,
  count(*) AS lookups, count(*) FILTER (len(addresses) = 0) AS unanswered
FROM numbered GROUP BY client, pauses
