WITH merged AS (
    SELECT *, 'kept' AS action FROM organizations ANTI JOIN organization_updates USING (organization_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, updated_at, received_at),
        if(EXISTS (FROM organizations AS o WHERE o.organization_id = u.organization_id), 'updated', 'inserted')
    FROM organization_updates AS u
    QUALIFY row_number() OVER (PARTITION BY organization_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (action, created_day), action
FROM (WITH organizations AS (FROM merged) FROM ${parsed_organizations})
