SELECT topic, CASE prov_long_id WHEN '1' THEN '750000' ELSE prov_long_id END AS province
FROM job_settings
