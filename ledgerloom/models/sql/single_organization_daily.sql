SELECT * FROM ${daily_balances} WHERE organization_id = ${busiest_organization}
