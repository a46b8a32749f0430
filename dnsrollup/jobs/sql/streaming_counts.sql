-- uses: merge_counts
SELECT row_key, cnt, day FROM merge_counts
