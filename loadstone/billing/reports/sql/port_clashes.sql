-- Two periods overlap if one, the newcomer, starts while the other holds the port. On a quiet port
-- they are simply compared. On a crowded one, starts and periods meet in calendar cells, and devices
-- are matched before their rows are, so the work follows the clashes and not the square of the rows.
WITH rivals AS (
    SELECT /*+ COALESCE(16777216) */ port_id, cell_shift, cell_index, h.co_id, h.cd_seqno,
           n.co_id AS new_co_id, n.cd_seqno AS new_cd_seqno
    FROM (SELECT /*+ COALESCE(16777216) */ DISTINCT port_id, cell_shift, cell_index, co_id, cd_seqno FROM held_cells) h
    JOIN (SELECT /*+ COALESCE(16777216) */ DISTINCT port_id, cell_shift, cell_index, co_id, cd_seqno FROM start_cells) n
        USING (port_id, cell_shift, cell_index)
    WHERE (h.co_id, h.cd_seqno) <> (n.co_id, n.cd_seqno)
), clashes AS (
    SELECT h.port_id, h.row_num AS holder, h.first_day AS held_from, h.end_day AS held_to,
           n.row_num AS newcomer, n.first_day, n.end_day
    FROM periods h
    JOIN periods n ON n.port_id = h.port_id AND n.first_day BETWEEN h.first_day AND h.last_day
    WHERE NOT h.is_crowded AND NOT n.is_crowded AND (h.co_id, h.cd_seqno) <> (n.co_id, n.cd_seqno)
    UNION ALL
    SELECT h.port_id, h.row_num, h.first_day, h.end_day, n.row_num, n.first_day, n.end_day
    FROM rivals r
    JOIN held_cells h USING (port_id, cell_shift, cell_index, co_id, cd_seqno)
    JOIN start_cells n ON n.port_id = r.port_id AND n.cell_shift = r.cell_shift AND n.cell_index = r.cell_index
                      AND n.co_id = r.new_co_id AND n.cd_seqno = r.new_cd_seqno
)
SELECT least(holder, newcomer) AS row_num_a, greatest(holder, newcomer) AS row_num_b, port_id,
       first_day AS overlap_from, least(held_to, end_day) AS overlap_to
FROM clashes
-- Periods that start on the same day meet in both roles.
WHERE held_from < first_day OR holder < newcomer
