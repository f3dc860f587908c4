-- The days of the closed period.
SELECT unnest(generate_series(DATE '2019-01-14', DATE '2024-04-30', INTERVAL 1 DAY))::DATE AS dt
