-- uses: warehouse_day_load
SELECT
  CASE WHEN day < '20240221' THEN date_trunc('day', slot_start)::TIMESTAMP
       WHEN day < '20240227' THEN date_trunc('hour', slot_start)
       ELSE slot_start END AS period_start,
  domain, answer_ip, user_type, province,
  CASE WHEN day < '20240221' THEN 'day' WHEN day < '20240227' THEN 'hour' ELSE 'slot' END AS grain,
  sum(cnt)::BIGINT AS cnt
FROM warehouse_day_load GROUP BY ALL
