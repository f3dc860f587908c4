WITH members AS (
    SELECT organization_id, date_trunc('month', min(created_day))::DATE AS cohort
    FROM ${parsed_organizations}
    WHERE organization_id IS NOT NULL
    GROUP BY ALL
),
lives AS (SELECT *, unnest(range(date_diff('month', cohort, DATE '2024-04-01') + 1))::INT AS age_months FROM members),
curve AS (
    SELECT cohort, age_months,
        count(DISTINCT l.organization_id) AS cohort_size,
        count(DISTINCT i.organization_id) AS paying_organizations,
        round(coalesce(sum(amount_usd), 0), 2)::DECIMAL(18, 2) AS paid_usd
    FROM lives AS l
    LEFT JOIN (SELECT * FROM ${invoices_by_day} WHERE status = 'paid') AS i
        ON i.organization_id = l.organization_id AND date_trunc('month', i.dt) = cohort + to_months(age_months)
    GROUP BY ALL
)
SELECT *, (sum(paid_usd) OVER (PARTITION BY cohort ORDER BY age_months))::DECIMAL(18, 2) AS cumulative_paid_usd
FROM curve
