WITH RECURSIVE neighbours AS (
    SELECT unnest([sku_a, sku_b]) AS sku, unnest([sku_b, sku_a]) AS partner
    FROM sku_pair_affinity
    WHERE 10 * orders_together >= orders_a + orders_b - orders_together
),
reachable AS (
    SELECT sku, sku AS other FROM neighbours
    UNION
    SELECT reachable.sku, partner FROM reachable JOIN neighbours ON neighbours.sku = other
)
SELECT
    sku,
    min(other) AS group_sku,
    count(*) AS group_size,
    (SELECT count(*) FROM neighbours WHERE sku = reachable.sku) AS links
FROM reachable
GROUP BY sku
