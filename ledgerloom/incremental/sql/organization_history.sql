WITH counted AS (
    SELECT DISTINCT ON (organization_id, updated_at) *, [legal_entity_country_code, count_total_contracts_active]
        AS state
    FROM organization_updates
    ORDER BY organization_id, updated_at, update_id DESC
),
starts AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY organization_id ORDER BY updated_at)
)
SELECT organization_id, (row_number() OVER history)::INT AS version, legal_entity_country_code,
    count_total_contracts_active,
    updated_at AS valid_from, lead(updated_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY organization_id ORDER BY updated_at)
