-- A range is made of a few cells, so its usage is the sum of theirs and no port is paired with a range.
WITH cell_usage AS (
    SELECT /*+ COALESCE(16777216) */ cell_shift, cell_index, sum(n_rows) AS n_rows, count(*) AS n_used_ports
    FROM port_cells
    GROUP BY cell_shift, cell_index
), range_usage AS (
    SELECT range_id, sum(n_rows) AS n_rows, sum(n_used_ports) AS n_used_ports
    FROM range_cells
    JOIN cell_usage USING (cell_shift, cell_index)
    GROUP BY range_id
)
SELECT range_id, switch_code, IF(first_port <= last_port, last_port - first_port + 1, 0) AS n_ports,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_used_ports, 0) AS n_used_ports
FROM port_ranges
LEFT JOIN range_usage USING (range_id)
