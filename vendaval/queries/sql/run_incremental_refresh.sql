SELECT 1 AS run_number, *
FROM (WITH cutoff AS (SELECT epoch_us(TIMESTAMP '2025-01-16') AS moment) FROM ${marts_at_cutoff})
UNION ALL
SELECT 2, *
FROM (WITH cutoff AS (SELECT epoch_us(TIMESTAMP '2025-02-16') AS moment) FROM ${marts_at_cutoff})
UNION ALL
SELECT 3, *
FROM (WITH cutoff AS (SELECT 'infinity'::DOUBLE AS moment) FROM ${marts_at_cutoff})
