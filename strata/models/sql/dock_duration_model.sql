-- The normal equations, in exact whole numbers up to the last division.
WITH moments AS (
    SELECT
        warehouse_id,
        is_inbound,
        count(*) AS n,
        sum(x) AS sum_x,
        sum(y) AS sum_y,
        nullif(n * sum(x * x) - sum_x * sum_x, 0) AS spread_x,
        nullif(n * sum(y * y) - sum_y * sum_y, 0) AS spread_y,
        n * sum(x * y) - sum_x * sum_y AS spread_xy
    FROM (SELECT *, num_pallets::hugeint AS x, duration_minutes::hugeint AS y FROM gold_fact_dock)
    WHERE warehouse_id IS NOT NULL AND is_inbound IS NOT NULL AND x IS NOT NULL AND y > 0
    GROUP BY warehouse_id, is_inbound
)
SELECT
    warehouse_id,
    is_inbound,
    n AS visits,
    (sum_y - spread_xy / spread_x * sum_x) / n AS base_minutes,
    spread_xy / spread_x AS minutes_per_pallet,
    (spread_xy / spread_x) * (spread_xy / spread_y) AS r_squared
FROM moments
