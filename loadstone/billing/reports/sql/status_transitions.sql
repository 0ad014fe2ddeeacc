-- A hot device is cut into pieces of time, each with its own window. The one transition that crosses
-- each cut comes from the first and last states of the pieces.
WITH states AS (
    SELECT co_id, cd_seqno, piece, struct(upd_timestamp AS changed_at, cd_status AS status) AS state
    FROM changes_in_pieces
    WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL AND upd_timestamp IS NOT NULL AND cd_status IS NOT NULL
), pieces AS (
    SELECT co_id, cd_seqno, piece, min(state) AS first_state, max(state) AS last_state
    FROM states
    WHERE piece > 0
    GROUP BY co_id, cd_seqno, piece
), transitions AS (
    SELECT lag(state) OVER (PARTITION BY co_id, cd_seqno, piece ORDER BY state.changed_at, state.status) AS previous,
           state
    -- Only a hot device has so many repeats that they must be removed before the window.
    FROM (SELECT * FROM states WHERE piece = 0 UNION ALL SELECT DISTINCT * FROM states WHERE piece > 0)
    UNION ALL
    SELECT lag(last_state) OVER (PARTITION BY co_id, cd_seqno ORDER BY piece), first_state
    FROM pieces
), timed AS (
    -- Counting both times in whole seconds from one midnight drops their fractions.
    SELECT previous.status AS from_status, state.status AS to_status,
           CAST(CAST(previous.changed_at AS DATE) AS TIMESTAMP_NTZ) AS midnight,
           CAST(state.changed_at - midnight AS BIGINT) - CAST(previous.changed_at - midnight AS BIGINT) AS duration
    FROM transitions
    WHERE previous <> state
)
SELECT from_status, to_status, count(*) AS n_transitions, sum(duration) AS total_seconds, max(duration) AS max_seconds
FROM timed
GROUP BY from_status, to_status
