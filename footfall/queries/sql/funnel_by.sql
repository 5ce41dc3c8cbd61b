-- uses: all_segments
SELECT * FROM all_segments WHERE sessions >= 500
