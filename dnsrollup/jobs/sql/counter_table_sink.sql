-- uses: merge_counts
SELECT row_key, 'f' AS family, unnest(['cnt', 'day']) AS qualifier,
  unnest([cnt::VARCHAR, day]) AS cell_value
FROM merge_counts WHERE outcome != 'untouched'
