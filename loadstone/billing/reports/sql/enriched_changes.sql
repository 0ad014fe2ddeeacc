-- The two smaller tables are joined first, so the changes are shuffled at most once. Both joins have
-- their hot keys on the left and unique keys on the right, which adaptive execution can split.
WITH contracts AS (
    SELECT co_id, customer_id, plan_code, account_name, address.city
    FROM service_contracts
    LEFT JOIN billing_accounts USING (customer_id)
)
SELECT co_id, cd_seqno, upd_timestamp, customer_id, plan_code, account_name, city
FROM device_changes
LEFT JOIN contracts USING (co_id)
