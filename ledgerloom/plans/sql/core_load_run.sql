SELECT model, row_count, count(*)::INT AS checks_run, sum(failures)::BIGINT AS failures,
    bool_or(alerts AND NOT passed) AS alerted
FROM ${model_sizes}
JOIN ${quality_check_suite} USING (model)
GROUP BY ALL
