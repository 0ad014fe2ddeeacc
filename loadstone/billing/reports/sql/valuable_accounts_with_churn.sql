SELECT customer_id, segment_name, credit_limit, n_contracts
FROM billing_accounts
JOIN (
    SELECT customer_id, count(*) AS n_contracts
    FROM service_contracts
    GROUP BY customer_id
    HAVING bool_or(churned = 1)
) USING (customer_id)
JOIN (
    -- The hint lets Spark split the join for a large segment (see operators.skew.hide_partitioning).
    SELECT /*+ COALESCE(16777216) */ segment_name, sum(credit_limit) AS total_limit, count(credit_limit) AS n_limits
    FROM billing_accounts
    GROUP BY segment_name
) USING (segment_name)
-- Multiplying keeps the comparison exact; a decimal mean would be cut off.
WHERE credit_limit * n_limits > total_limit
