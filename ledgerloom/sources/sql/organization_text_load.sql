WITH checked AS (
    SELECT t.*, coalesce(v.bad, []) AS bad
    FROM organizations_text AS t
    LEFT JOIN (
        SELECT row_id, list(column_name) AS bad
        FROM ${declared_type_violations}
        WHERE column_name <> 'created_date'
        GROUP BY ALL
    ) AS v USING (row_id)
),
typed AS (
    SELECT row_id,
        try_cast(if('organization_id' IN bad, NULL, organization_id) AS BIGINT) AS organization_id,
        try_cast(if('first_payment_date' IN bad, NULL, first_payment_date) AS DATE) AS first_payment_date,
        try_cast(if('last_payment_date' IN bad, NULL, last_payment_date) AS DATE) AS last_payment_date,
        try_cast(if('legal_entity_country_code' IN bad, NULL, legal_entity_country_code) AS BIGINT)
            AS legal_entity_country_code,
        try_cast(if('count_total_contracts_active' IN bad, NULL, count_total_contracts_active) AS BIGINT)
            AS count_total_contracts_active,
        created_date,
        len(bad)::INT AS bad_values
    FROM checked
)
SELECT * FROM typed WHERE organization_id IS NOT NULL
