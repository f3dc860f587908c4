SELECT model, if(model = 'f_organizations_daily', 2, 1) AS attempt, row_count, attempt = 1 AS unchanged
FROM ${model_sizes}
