-- uses: answered_counters
WITH answers AS (
  SELECT day, domain, province, answer_ip, server // 256 AS network, sum(cnt) AS total
  FROM answered_counters GROUP BY ALL
), provinces AS (
  SELECT day, domain, province, sum(total)::BIGINT AS lookups, count(DISTINCT network) AS networks,
    first(answer_ip ORDER BY total DESC, answer_ip) AS main_answer
  FROM answers GROUP BY ALL
), agreeing AS (
  SELECT DISTINCT day, domain, a.province
  FROM answers a JOIN answers b USING (day, domain, network) WHERE a.province != b.province
)
SELECT provinces.*, agreeing_provinces
FROM provinces ANTI JOIN agreeing USING (day, domain, province)
JOIN (SELECT day, domain, count(*) AS agreeing_provinces FROM agreeing GROUP BY ALL)
  USING (day, domain)
