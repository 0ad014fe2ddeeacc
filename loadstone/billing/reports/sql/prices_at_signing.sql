-- A plan has a handful of periods. With them in one list, each contract needs one lookup and no regrouping.
WITH plans AS (
    SELECT /*+ COALESCE(16777216) */ plan_code,
           collect_list(struct(valid_from, valid_to, plan_family, monthly_fee)) AS periods
    FROM rate_plans
    GROUP BY plan_code
), priced AS (
    SELECT co_id, plan_code, co_signed_date,
           filter(periods, p -> p.valid_from <= co_signed_date
                                AND coalesce(co_signed_date < p.valid_to, true)) AS valid,
           array_max(valid) AS newest
    FROM service_contracts
    LEFT JOIN plans USING (plan_code)
)
SELECT co_id, plan_code, co_signed_date, CAST(coalesce(array_size(valid), 0) AS BIGINT) AS n_matches,
       newest.valid_from, newest.plan_family, newest.monthly_fee
FROM priced
