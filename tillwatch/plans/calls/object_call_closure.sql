WITH RECURSIVE owned AS (
    SELECT exec_id, parent_exec_id, object_id
    FROM exec_log JOIN statement_text USING (sql_handle)
    WHERE object_id IS NOT NULL
), calls AS (
    SELECT DISTINCT parent.object_id AS caller_id, child.object_id AS callee_id
    FROM owned parent JOIN owned child ON child.parent_exec_id = parent.exec_id
), chains(caller_id, callee_id, hops) USING KEY (caller_id, callee_id) AS (
    SELECT caller_id, callee_id, 1 FROM calls
    UNION ALL
    SELECT DISTINCT chains.caller_id, calls.callee_id, chains.hops + 1
    FROM chains
    JOIN calls ON calls.caller_id = chains.callee_id
    ANTI JOIN recurring.chains known
        ON known.caller_id = chains.caller_id AND known.callee_id = calls.callee_id
)
SELECT * FROM chains
