-- uses: lookup_events
WITH gaps AS (
  SELECT *, date_diff('second',
    lag(event_time) OVER (PARTITION BY client, domain ORDER BY event_time), event_time) AS gap
  FROM (SELECT DISTINCT client, domain, event_time FROM lookup_events)
), pairs AS (
  SELECT client, domain, count(*) AS times, min(event_time) AS first_time,
    max(event_time) AS last_time, list(gap ORDER BY gap) FILTER (gap IS NOT NULL) AS sorted_gaps
  FROM gaps GROUP BY ALL HAVING times >= 8
)
SELECT * EXCLUDE (sorted_gaps),
  len(list_filter(sorted_gaps, lambda g: 10 * abs(g - typical_gap) <= typical_gap)) AS regular_gaps
FROM (SELECT *, sorted_gaps[times // 2] AS typical_gap FROM pairs)
WHERE typical_gap >= 30 AND 5 * regular_gaps >= 4 * (times - 1)
