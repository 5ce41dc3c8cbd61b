-- uses: session_steps, step_labels
WITH counted AS (
    SELECT step_order, step, count(session_id) AS sessions
    FROM step_labels LEFT JOIN session_steps USING (step_order)
    GROUP BY ALL
),
compared AS (
    SELECT *,
           sessions / nullif(lag(sessions) OVER steps, 0) AS step_conversion,
           sessions / nullif(first(sessions) OVER steps, 0) AS cumulative_conversion,
           lag(sessions) OVER steps - sessions AS dropped,
           1 - step_conversion AS drop_off_rate
    FROM counted
    WINDOW steps AS (ORDER BY step_order)
)
SELECT *,
       dropped / nullif(sum(dropped) OVER (), 0) AS share_of_total_loss,
       if(step_order > 0, row_number() OVER (ORDER BY dropped DESC NULLS LAST, step_order), NULL)
           AS loss_rank
FROM compared
