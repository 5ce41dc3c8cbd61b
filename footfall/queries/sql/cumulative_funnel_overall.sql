-- uses: cumulative_funnel, step_labels
WITH counted AS (
    SELECT step_order, step, count(session_id) AS sessions
    FROM step_labels LEFT JOIN cumulative_funnel ON furthest_step >= step_order
    GROUP BY ALL
)
SELECT *,
       sessions / nullif(lag(sessions) OVER steps, 0) AS step_conversion,
       sessions / nullif(first(sessions) OVER steps, 0) AS cumulative_conversion,
       lag(sessions) OVER steps - sessions AS dropped,
       1 - step_conversion AS drop_off_rate
FROM counted
WINDOW steps AS (ORDER BY step_order)
