-- uses: fct_funnel
-- A row for each saved filter and session that it selects.
SELECT filter_id, fct_funnel.*
FROM report_filters, fct_funnel
WHERE (date_from IS NULL OR session_date >= date_from)
  AND (date_to IS NULL OR session_date <= date_to)
  AND (ifnull(len(device_categories), 0) = 0 OR list_contains(device_categories, device_category))
  AND (ifnull(len(channel_groups), 0) = 0 OR list_contains(channel_groups, channel_group))
  AND (ifnull(len(countries), 0) = 0 OR list_contains(countries, country))
  AND (ifnull(len(user_types), 0) = 0 OR list_contains(user_types, user_type))
