WITH screened AS (
    SELECT
        invoice_id IS NULL AS missing_id,
        NOT EXISTS (FROM organizations AS o WHERE o.organization_id = i.organization_id) AS unknown_organization,
        NOT EXISTS (
            FROM map_invoice_dates AS m WHERE m.parent_invoice_id = i.parent_invoice_id AND random_date IS NOT NULL
        ) AS undated,
        coalesce(status, '') NOT IN (
            'cancelled', 'credited', 'failed', 'open', 'paid', 'pending', 'processing', 'refunded', 'skipped'
        ) AS unknown_status,
        NOT regexp_full_match(coalesce(currency, ''), '[A-Z]{3}') AS bad_currency,
        amount IS NULL AS missing_amount,
        coalesce(fx_rate, 0) <= 0 AS bad_rate
    FROM invoices AS i
),
counts AS (
    SELECT coalesce(count_if(COLUMNS(*)), 0)::BIGINT, count(*) AS rows_checked
    FROM (SELECT *, greatest(*COLUMNS(*)) AS any_rule FROM screened)
)
SELECT rule, failures, rows_checked
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME rule VALUE failures)
