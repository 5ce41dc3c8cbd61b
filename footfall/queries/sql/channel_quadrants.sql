-- uses: acquisition_quality
SELECT segment, user_share, revenue_share, revenue_share - user_share AS share_gap,
       revenue_per_user,
       acquired_users > median(acquired_users) OVER () AS high_volume,
       revenue_per_user > median(revenue_per_user) OVER () AS high_value
FROM acquisition_quality
WHERE level = 'source_medium'
