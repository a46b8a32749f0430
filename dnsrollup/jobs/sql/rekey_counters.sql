-- uses: warehouse_day_load, domain_sites
SELECT md5(new_key)[:8] || '|' || new_key AS row_key, sum(cnt)::BIGINT AS cnt, day
FROM (
  SELECT cnt, day, concat_ws('|', split_part(row_key, '|', 2), split_part(row_key, '|', 3),
    domain, site, level, answer_ip, user_type, province) AS new_key
  FROM warehouse_day_load JOIN domain_sites USING (domain)
) GROUP BY ALL
