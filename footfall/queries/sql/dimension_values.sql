-- uses: all_segments
SELECT dimension, segment,
       row_number() OVER (
           PARTITION BY dimension
           ORDER BY if(dimension = 'session_hour', try_cast(segment AS INT), 0), segment
       ) AS sort_order
FROM all_segments
WHERE segment IS NOT NULL
