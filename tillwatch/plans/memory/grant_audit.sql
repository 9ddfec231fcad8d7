WITH moves AS (
    SELECT *, row_number() OVER history AS run_no,
           nullif(sign(grant_kb::HUGEINT - lag(grant_kb) OVER history), 0) AS move
    FROM (SELECT DISTINCT * FROM exec_log)
    WHERE grant_kb IS NOT NULL
    WINDOW history AS (PARTITION BY sql_handle, start_offset, end_offset ORDER BY ts, exec_id)
), turns AS (
    SELECT *, move != lag(move) OVER changes AS flipped
    FROM moves
    WINDOW changes AS (
        PARTITION BY sql_handle, start_offset, end_offset, move IS NULL ORDER BY run_no)
), labelled AS (
    SELECT *, count(*) FILTER (flipped) OVER history AS flips,
           CASE WHEN run_no = 1 THEN 'No: FirstExecution'
                WHEN flips >= 4 THEN 'No: Feedback disabled'
                WHEN move IS NOT NULL THEN 'Yes: Adjusting'
                WHEN count(move) OVER history > 0 THEN 'Yes: Stable'
                WHEN ideal_kb <= grant_kb AND 2 * used_kb >= grant_kb THEN 'No: Accurate Grant'
                ELSE 'Unadjusted' END AS grant_state
    FROM turns
    WINDOW history AS (PARTITION BY sql_handle, start_offset, end_offset ORDER BY run_no)
)
SELECT exec_id, sql_handle, start_offset, end_offset, grant_kb, flips, grant_state FROM labelled
