WITH listed_once AS (
    SELECT DISTINCT ON (organization_id) * EXCLUDE (created_date_ts, created_day)
    FROM ${parsed_organizations}
    ORDER BY organization_id, created_date_ts NULLS LAST
),
billed_once AS (SELECT DISTINCT * FROM invoices)
SELECT organization_id, reported.balance_usd AS reported_usd, clean.balance_usd AS without_repeats_usd,
    (reported_usd - without_repeats_usd)::DECIMAL(18, 2) AS overstated_usd
FROM ${daily_balances} AS reported
JOIN (WITH organizations AS (FROM listed_once), invoices AS (FROM billed_once) FROM ${daily_balances}) AS clean
    USING (organization_id, dt)
WHERE dt = DATE '2024-04-30' AND overstated_usd <> 0
