WITH fees AS (
    SELECT /*+ COALESCE(16777216) */ plan_code, max_by(monthly_fee, valid_from) AS fee
    FROM rate_plans
    WHERE valid_from <= last_day(:MONTH) AND coalesce(last_day(:MONTH) < valid_to, true)
    GROUP BY plan_code
)
SELECT co_id,
       least(datediff(last_day(:MONTH), co_signed_date) + 1, day(last_day(:MONTH))) AS billed_days,
       -- Narrow operands leave the quotient enough decimal places to tell on which side of half a cent it lies.
       CAST(fee * CAST(billed_days AS DECIMAL(2, 0)) * (100BD - coalesce(discount_pct, 0BD))
            / CAST(day(last_day(:MONTH)) * 100 AS DECIMAL(4, 0)) AS DECIMAL(12, 2)) AS charge,
       add_months(co_signed_date, term_months) AS term_end
FROM service_contracts
LEFT JOIN fees USING (plan_code)
WHERE co_signed_date <= last_day(:MONTH)
