-- uses: warehouse_day_load
-- The sound rows whose answer is an address, with its number.
SELECT *, list_sum(list_transform(string_split(answer_ip, '.'),
  lambda piece, i: TRY_CAST(piece AS BIGINT) << (8 * (4 - i))))::BIGINT AS server
FROM warehouse_day_load
WHERE regexp_full_match(answer_ip || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}')
