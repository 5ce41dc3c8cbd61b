-- uses: selected_sessions, session_steps, step_labels
WITH reached AS (
    SELECT filter_id, step_order, count(*) AS n
    FROM selected_sessions JOIN session_steps USING (session_id)
    GROUP BY ALL
),
counted AS (
    SELECT filter_id, step_order, step, ifnull(n, 0) AS sessions
    FROM report_filters CROSS JOIN step_labels LEFT JOIN reached USING (filter_id, step_order)
)
SELECT *,
       sessions / nullif(lag(sessions) OVER steps, 0) AS step_conversion,
       sessions / nullif(first(sessions) OVER steps, 0) AS cumulative_conversion,
       lag(sessions) OVER steps - sessions AS dropped,
       1 - step_conversion AS drop_off_rate
FROM counted
WINDOW steps AS (PARTITION BY filter_id ORDER BY step_order)
