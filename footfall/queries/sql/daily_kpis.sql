-- uses: fct_daily_kpis
SELECT * FROM fct_daily_kpis ORDER BY event_date
