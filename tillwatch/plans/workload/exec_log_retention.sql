SELECT sql_handle, start_offset, end_offset, ts::DATE AS run_date,
       if(ts < '2023-12-25', 'summary', 'detail') AS tier, count(*) AS runs,
       sum(elapsed_us)::BIGINT AS total_elapsed_us, sum(cpu_us)::BIGINT AS total_cpu_us,
       sum(logical_reads)::BIGINT AS total_reads, max(elapsed_us) AS max_elapsed_us,
       max(grant_kb) AS max_grant_kb, count(*) FILTER (ideal_kb > grant_kb) AS spills
FROM (SELECT DISTINCT * FROM exec_log)
GROUP BY ALL
