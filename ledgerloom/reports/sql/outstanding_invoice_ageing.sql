SELECT organization_id, count(*) AS invoice_rows, max(age)::INT AS oldest_age_days,
    round(coalesce(sum(amount_usd) FILTER (age BETWEEN 0 AND 30), 0), 2)::DECIMAL(18, 2) AS usd_0_30,
    round(coalesce(sum(amount_usd) FILTER (age BETWEEN 31 AND 60), 0), 2)::DECIMAL(18, 2) AS usd_31_60,
    round(coalesce(sum(amount_usd) FILTER (age BETWEEN 61 AND 90), 0), 2)::DECIMAL(18, 2) AS usd_61_90,
    round(coalesce(sum(amount_usd) FILTER (age >= 91), 0), 2)::DECIMAL(18, 2) AS usd_over_90
FROM (SELECT *, DATE '2024-04-30' - dt AS age FROM ${invoices_by_day})
WHERE status IN ('open', 'pending', 'processing') AND age >= 0
GROUP BY ALL
