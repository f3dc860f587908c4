WITH statuses AS (
    SELECT unnest([
        'cancelled', 'credited', 'failed', 'open', 'paid', 'pending', 'processing', 'refunded', 'skipped'
    ]) AS status
),
amounts AS (
    SELECT c.dt, o.organization_id, s.status,
        round(sum(if(i.status = s.status, i.amount_usd, 0)), 2)::DECIMAL(18, 2) AS amount
    FROM ${calendar} AS c
    LEFT JOIN ${parsed_organizations} AS o ON o.created_day <= c.dt
    LEFT JOIN ${invoices_by_day} AS i ON i.organization_id = o.organization_id AND i.dt = c.dt,
    statuses AS s
    GROUP BY ALL
),
running AS (
    SELECT *,
        (sum(amount) OVER (history ROWS UNBOUNDED PRECEDING))::DECIMAL(18, 2) AS through,
        (sum(amount) OVER (history ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW))::DECIMAL(18, 2) AS earlier
    FROM amounts
    WINDOW history AS (PARTITION BY organization_id, status ORDER BY dt)
),
wide AS (
    PIVOT running
    ON status IN ('cancelled', 'credited', 'failed', 'open', 'paid', 'pending', 'processing', 'refunded', 'skipped')
    USING min(amount) AS day, min(through) AS through, min(earlier) AS earlier
    GROUP BY dt, organization_id
)
SELECT dt, organization_id,
    COLUMNS('(.*)_day') AS 'daily_\1_amount_usd',
    (paid_day - refunded_day)::DECIMAL(18, 2) AS daily_simplified_balance_usd,
    cancelled_through AS total_cancelled_amount_usd, cancelled_earlier AS total_previous_cancelled_amount_usd,
    credited_through AS total_credited_amount_usd, credited_earlier AS total_previous_credited_amount_usd,
    failed_through AS total_failed_amount_usd, failed_earlier AS total_previous_failed_amount_usd,
    open_through AS total_open_amount_usd, open_earlier AS total_previous_open_amount_usd,
    paid_through AS total_paid_amount_usd, paid_earlier AS total_previous_paid_amount_usd,
    pending_through AS total_pending_amount_usd, pending_earlier AS total_previous_pending_amount_usd,
    processing_through AS total_processing_amount_usd, processing_earlier AS total_previous_processing_amount_usd,
    refunded_through AS total_refunded_amount_usd, refunded_earlier AS total_previous_refunded_amount_usd,
    skipped_through AS total_skipped_amount_usd, skipped_earlier AS total_previous_skipped_amount_usd,
    (paid_through - refunded_through)::DECIMAL(18, 2) AS total_simplified_balance_usd,
    (paid_earlier - refunded_earlier)::DECIMAL(18, 2) AS total_previous_simplified_balance_usd,
    -- Whole hundredths by integer division, because dividing decimals would give a double.
    (0.01 * coalesce(
        (20000 * abs(total_simplified_balance_usd)::DECIMAL(30, 2)
            + 100 * abs(total_previous_simplified_balance_usd))::HUGEINT
        // nullif(200 * abs(total_previous_simplified_balance_usd)::DECIMAL(30, 2), 0)::HUGEINT,
        0
    ))::DECIMAL(18, 2) AS total_simplified_balance_day_on_day_ratio
FROM wide
