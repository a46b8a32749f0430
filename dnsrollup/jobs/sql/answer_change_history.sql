-- uses: warehouse_day_load
WITH main_answers AS (
  SELECT domain, day, answer_ip FROM warehouse_day_load WHERE answer_ip NOT IN ('-1', '')
  GROUP BY domain, day, answer_ip
  QUALIFY row_number() OVER (PARTITION BY domain, day ORDER BY sum(cnt) DESC, answer_ip) = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY day)
    - row_number() OVER (PARTITION BY domain, answer_ip ORDER BY day) AS run
  FROM main_answers
), runs AS (
  SELECT domain, min(day) AS first_day, max(day) AS last_day, answer_ip, count(*) AS active_days
  FROM numbered GROUP BY domain, answer_ip, run
)
SELECT *, lead(first_day) OVER (PARTITION BY domain ORDER BY first_day) AS replaced_on FROM runs
