-- uses: usable_ranges
WITH cuts AS (
  SELECT DISTINCT location_code, unnest([int_startip, int_endip::HUGEINT + 1]) AS cut
  FROM usable_ranges
), pieces AS (
  SELECT *, lead(cut) OVER (PARTITION BY location_code ORDER BY cut) - 1 AS piece_end FROM cuts
), typed AS (
  SELECT location_code, cut, piece_end, user_type
  FROM pieces JOIN usable_ranges USING (location_code) WHERE cut BETWEEN int_startip AND int_endip
  QUALIFY row_number() OVER (
    PARTITION BY location_code, cut
    ORDER BY int_endip::HUGEINT - int_startip, int_startip, user_type) = 1
), marked AS (
  SELECT *, coalesce(lag(piece_end) OVER w + 1 != cut OR lag(user_type) OVER w != user_type, true)
    AS starts_run
  FROM typed WINDOW w AS (PARTITION BY location_code ORDER BY cut)
), runs AS (
  SELECT *, count_if(starts_run) OVER (PARTITION BY location_code ORDER BY cut) AS run FROM marked
)
SELECT location_code, min(cut)::BIGINT AS int_startip, max(piece_end)::BIGINT AS int_endip,
  user_type
FROM runs GROUP BY location_code, run, user_type
