SELECT * FROM ${organizations_daily_build} WHERE organization_id = ${busiest_organization}
