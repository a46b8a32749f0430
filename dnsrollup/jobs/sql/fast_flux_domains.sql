-- uses: lookup_events
SELECT day, domain, lookups, len(seen) AS servers,
  len(list_distinct(list_transform(seen, lambda a: string_split(a, '.')[:2]))) AS networks,
  answer_sets
FROM (
  SELECT day, domain, count(*) AS lookups, list_distinct(flatten(list(addresses))) AS seen,
    count(DISTINCT list_sort(addresses)) AS answer_sets
  FROM lookup_events WHERE len(addresses) > 0 GROUP BY ALL
) WHERE servers >= 10 AND networks >= 5 AND answer_sets >= 5
