-- The days of the reporting period.
SELECT unnest(generate_series(DATE '2024-09-01', DATE '2024-11-30', INTERVAL 1 DAY))::DATE
           AS calendar_date
