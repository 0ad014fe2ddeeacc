SELECT CAST(grouping_id() AS INT) AS total_level, plan_code, sales_channel, term_months,
       count(*) AS n_contracts, count(DISTINCT customer_id) AS n_accounts,
       sum(coalesce(complaint_count, 0)) AS n_complaints
FROM service_contracts
GROUP BY CUBE (plan_code, sales_channel, term_months)
