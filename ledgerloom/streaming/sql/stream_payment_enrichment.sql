SELECT DISTINCT ON (p.update_id) p.update_id, p.invoice_id, p.organization_id, p.updated_at, p.amount_usd,
    o.update_id AS organization_update_id, o.legal_entity_country_code, o.count_total_contracts_active
FROM ${distinct_invoice_updates} AS p
LEFT JOIN organization_updates AS o ON o.organization_id = p.organization_id AND o.updated_at <= p.updated_at
WHERE NOT p.is_deleted AND p.status = 'paid'
ORDER BY p.update_id, o.updated_at DESC, o.update_id DESC
