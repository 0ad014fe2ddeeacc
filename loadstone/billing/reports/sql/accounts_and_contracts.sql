-- Spark cannot split a hot key of a full outer join, but it can in the left join of this equivalent.
SELECT c.customer_id, c.co_id, IF(a.customer_id IS NULL, 'contract_only', 'both') AS match_kind,
       c.plan_code, a.segment_name
FROM service_contracts c
LEFT JOIN billing_accounts a ON a.customer_id = c.customer_id
UNION ALL
SELECT customer_id, NULL, 'account_only', NULL, segment_name
FROM billing_accounts
LEFT ANTI JOIN (SELECT DISTINCT customer_id FROM service_contracts) USING (customer_id)
