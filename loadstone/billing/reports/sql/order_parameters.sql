-- The parser stops at the end of the first value. Put in a list with an end mark, a line is one
-- complete value only if the very next element is that mark.
WITH parsed AS (
    SELECT xxhash64(line_text) AS end_mark, try_parse_json('[' || line_text || ',' || end_mark || ']') AS pair
    FROM order_lines
), orders AS (
    SELECT try_variant_get(pair, '$[0].dealer.dealer_code', 'string') AS dealer_code,
           IF(try_variant_get(pair, '$[1]', 'bigint') = end_mark,
              try_variant_get(pair, '$[0].params', 'map<string, string>'), NULL) AS params
    FROM parsed
)
SELECT param_name, param_value, count(*) AS n_orders, count(DISTINCT dealer_code) AS n_dealers
FROM orders
-- Without OUTER, Spark would parse each line again to test for an empty map first.
LATERAL VIEW OUTER explode(params) entries AS param_name, param_value
WHERE param_name IS NOT NULL
GROUP BY param_name, param_value
