WITH cleaned AS (
    SELECT co_id, coalesce(array_size(addons), 0) AS n_entries,
           filter(transform(coalesce(addons, array()), code -> upper(trim(code))), code -> code <> '') AS codes
    FROM service_contracts
)
SELECT co_id, n_entries,
       sort_array(array_distinct(codes)) AS addon_set,
       array_contains(addon_set, 'ROAM') AS has_roaming,
       -- The most frequent code is the one whose removal leaves the fewest entries.
       array_min(
           transform(addon_set, code -> struct(size(array_remove(codes, code)) AS n_others, code AS code))
       ).code AS top_addon
FROM cleaned
