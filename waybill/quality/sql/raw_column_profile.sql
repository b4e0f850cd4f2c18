WITH layout (table_name, column_names) AS (
    VALUES
        ('raw_shipments', ['shipment_id', 'order_id', 'carrier_id', 'warehouse_id', 'ship_date',
            'delivery_date', 'status']),
        ('raw_carriers', ['carrier_id', 'carrier_name']),
        ('raw_warehouses', ['warehouse_id', 'region'])
),
records (table_name, texts) AS (
    SELECT 'raw_shipments', [shipment_id, order_id, carrier_id, warehouse_id, ship_date, delivery_date, status]
    FROM raw_shipments
    UNION ALL SELECT 'raw_carriers', [carrier_id, carrier_name] FROM raw_carriers
    UNION ALL SELECT 'raw_warehouses', [warehouse_id, region] FROM raw_warehouses
),
counted AS (
    SELECT *, count(*) AS n
    FROM (SELECT table_name, unnest(column_names) AS column_name, unnest(texts) AS cell
        FROM records NATURAL JOIN layout)
    GROUP BY ALL
)
SELECT
    table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (regexp_full_match(cell, ' *')), 0)::BIGINT AS n_blank,
    count(cell) AS n_distinct,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    max(n) FILTER (cell IS NOT NULL) AS top_count
FROM (SELECT table_name, unnest(column_names) AS column_name FROM layout) LEFT JOIN counted
    USING (table_name, column_name)
GROUP BY table_name, column_name
