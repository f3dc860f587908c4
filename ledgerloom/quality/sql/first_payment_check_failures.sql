SELECT organization_id, first_payment_date, created_date_ts, (created_day - first_payment_date)::INT AS days_early
FROM ${parsed_organizations}
WHERE first_payment_date < created_day
