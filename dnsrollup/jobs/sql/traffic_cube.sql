-- uses: warehouse_day_load
SELECT day, province, user_type, sum(cnt)::BIGINT AS lookups,
  sum(CASE answer_ip WHEN '-1' THEN cnt ELSE 0 END)::BIGINT AS no_answer,
  count(DISTINCT domain) AS domains
FROM warehouse_day_load GROUP BY CUBE (day, province, user_type) HAVING count(*) > 0
