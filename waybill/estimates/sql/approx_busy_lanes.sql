SELECT warehouse_id, carrier_id, count(*) AS approx_shipments, sum(count(*)) OVER ()::BIGINT AS total_shipments
FROM shipments
WHERE warehouse_id IS NOT NULL AND carrier_id IS NOT NULL
GROUP BY warehouse_id, carrier_id
QUALIFY 500 * approx_shipments >= total_shipments
