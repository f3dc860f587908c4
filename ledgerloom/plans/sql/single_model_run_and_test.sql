SELECT model, check_name, (SELECT count(*) FROM organizations) AS rows_checked, failures, passed
FROM ${quality_check_suite}
WHERE model = 'd_organizations'
