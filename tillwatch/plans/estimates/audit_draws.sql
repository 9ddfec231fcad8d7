SELECT sale_id,
       (('0x' || md5(sale_id || ':audit')[:8])::BIGINT % 1000000 * 0.000001)::DECIMAL(6,6) AS draw
FROM sale_ledger
