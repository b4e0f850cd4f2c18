-- The cleaning rules and the layers, as common table expressions for the other statements.
WITH naming_rules (rule_no, token, label) AS (
    VALUES
        (1, 'dhl', 'DHL'), (2, 'fed', 'FedEx'), (3, 'ups', 'UPS'), (4, 'usps', 'USPS'), (5, 'amazon', 'Amazon'),
        (6, 'maersk', 'Maersk'), (7, 'robinson', 'C.H. Robinson'), (8, 'xpo', 'XPO Logistics'),
        (9, 'hunt', 'J.B. Hunt'), (10, 'kintetsu', 'Kintetsu World Express'), (11, 'nippon', 'Nippon Express'),
        (12, 'schenker', 'DB Schenker'), (13, 'schneider', 'Schneider National'), (14, 'swift', 'Knight-Swift'),
        (15, 'landstar', 'Landstar'), (16, 'werner', 'Werner Enterprises'), (17, 'old', 'Old Dominion'),
        (18, 'estes', 'Estes Express'), (19, 'yrc', 'YRC Freight'), (20, 'dpd', 'DPD'), (21, 'royal', 'Royal Mail'),
        (22, 'canada', 'Canada Post'), (23, 'australia', 'Australia Post'), (24, 'japan', 'Japan Post'),
        (25, 'poste', 'La Poste')
),
spellings AS (
    SELECT carrier_name, translate(carrier_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT carrier_name FROM raw_carriers UNION SELECT carrier_name FROM incoming_carriers)
    WHERE carrier_name IS NOT NULL
),
name_readings AS (
    SELECT carrier_name, folded, min(rule_no) AS rule_no,
        coalesce(arg_min(label, rule_no), carrier_name) AS canonical_name
    FROM spellings LEFT JOIN naming_rules ON contains(folded, token)
    GROUP BY carrier_name, folded
),
date_texts AS (
    SELECT date_text, regexp_replace(trim(date_text, ' '), '[ T]([01]\d|2[0-3])(:[0-5]\d){1,2}$', '') AS bare
    FROM (
        SELECT unnest([ship_date, delivery_date]) AS date_text FROM raw_shipments
        UNION SELECT unnest([ship_date, delivery_date]) FROM incoming_shipments
    )
    WHERE date_text IS NOT NULL
),
date_parts AS (
    SELECT
        date_text,
        regexp_extract_all(bare, '\d+') AS n,
        ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november',
         'december', 'jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'] AS months,
        CASE
            WHEN regexp_full_match(bare, '\d{4}(-\d\d?){2}|\d{4}(/\d\d?){2}') THEN n
            WHEN regexp_full_match(bare, '(\d\d?-){2}\d{4}|(\d\d?/){2}\d{4}') THEN [n[3], n[1], n[2]]
            WHEN regexp_full_match(bare, '\d{8}') THEN [bare[1:4], bare[5:6], bare[7:8]]
            WHEN regexp_full_match(bare, '[A-Za-z]+ \d\d?, \d{4}')
                THEN [n[2], ((list_position(months, lower(split_part(bare, ' ', 1))) - 1) % 12 + 1)::VARCHAR, n[1]]
        END::INTEGER[] AS ymd
    FROM date_texts
),
date_readings AS (
    SELECT date_text, CASE WHEN ymd[1] > 0 THEN try(make_date(ymd[1], ymd[2], ymd[3])) END AS parsed_date
    FROM date_parts
),
-- Raw rows, and the next delivery as it would land, each with its cleaned values.
all_reports AS (
    SELECT
        r.*,
        shipped.parsed_date AS shipped_on,
        delivered.parsed_date AS delivered_on,
        CASE
            WHEN regexp_matches(status, '^[dD]') THEN 'Delivered'
            WHEN regexp_matches(status, '^([pP]|[iI][nN])') THEN 'Pending'
            WHEN regexp_full_match(status, '[fF][aA][iI][lL]') THEN 'Failed'
            ELSE 'NA'
        END AS clean_status,
        if(weight > 0 AND isfinite(weight), weight, NULL) AS clean_weight
    FROM (
        SELECT *, false AS is_incoming FROM raw_shipments
        UNION ALL BY NAME
        SELECT * RENAME (line_no AS arrival_no), TIMESTAMP '2026-07-01 12:00:00' AS landed_at, true AS is_incoming
        FROM incoming_shipments
    ) AS r
    LEFT JOIN date_readings AS shipped ON shipped.date_text = r.ship_date
    LEFT JOIN date_readings AS delivered ON delivered.date_text = r.delivery_date
),
reports AS (
    SELECT * FROM all_reports WHERE NOT is_incoming
),
timelines AS (
    SELECT DISTINCT * FROM reports WHERE shipment_id IS NOT NULL
),
shipments AS (
    SELECT * FROM timelines
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, arrival_no DESC) = 1
),
carrier_reports AS (
    SELECT * FROM raw_carriers LEFT JOIN name_readings USING (carrier_name) WHERE carrier_id IS NOT NULL
),
carriers AS (
    SELECT * FROM carrier_reports
    QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY landed_at DESC, arrival_no DESC) = 1
),
warehouses AS (
    SELECT * FROM raw_warehouses WHERE warehouse_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY landed_at, arrival_no) = 1
),
report_kinds AS (
    SELECT
        *,
        CASE
            WHEN row_number() OVER arrival = 1 THEN 'new'
            WHEN lag(content) OVER arrival IS NOT DISTINCT FROM content THEN 'resent'
            ELSE 'changed'
        END AS kind
    FROM (SELECT *, (order_id, carrier_id, warehouse_id, ship_date, delivery_date, status, weight) AS content
        FROM timelines)
    WINDOW arrival AS (PARTITION BY shipment_id ORDER BY landed_at, arrival_no)
),
status_moves AS (
    SELECT
        arrival_no, landed_at, shipment_id, clean_status AS to_status,
        lag(clean_status) OVER (PARTITION BY shipment_id ORDER BY landed_at, arrival_no) AS from_status
    FROM timelines
    QUALIFY from_status IS DISTINCT FROM to_status
),
defect_flags AS (
    SELECT
        shipment_id, warehouse_id, s.arrival_no,
        (ship_date IS NULL) <> (shipped_on IS NULL) AS bad_ship_date,
        (delivery_date IS NULL) <> (delivered_on IS NULL) AS bad_delivery_date,
        coalesce(delivered_on < shipped_on, false) AS delivery_before_ship,
        clean_status = 'NA' AS unknown_status,
        (weight IS NULL) <> (clean_weight IS NULL) AS bad_weight,
        c.arrival_no IS NULL AS unknown_carrier,
        w.arrival_no IS NULL AS unknown_warehouse
    FROM shipments s LEFT JOIN carriers c USING (carrier_id) LEFT JOIN warehouses w USING (warehouse_id)
),
offered_carriers AS (
    SELECT * FROM incoming_carriers LEFT JOIN name_readings USING (carrier_name) WHERE carrier_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY line_no DESC) = 1
),
offered_warehouses AS (
    SELECT * FROM incoming_warehouses WHERE warehouse_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY line_no) = 1
),
cleaned_reports AS (
    SELECT
        shipment_id, order_id, carrier_id, warehouse_id, landed_at, arrival_no, is_incoming,
        shipped_on AS ship_date,
        coalesce(delivered_on < shipped_on, false) AS repaired,
        if(repaired, shipped_on + 2, delivered_on) AS delivery_date,
        clean_status AS status,
        clean_weight AS weight
    FROM all_reports
    WHERE shipment_id IS NOT NULL
),
silver AS (
    SELECT * FROM cleaned_reports WHERE NOT is_incoming
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, arrival_no DESC) = 1
),
gold AS (
    SELECT silver.*, canonical_name AS carrier_name, region, delivery_date - ship_date AS transit
    FROM silver LEFT JOIN carriers USING (carrier_id) LEFT JOIN warehouses USING (warehouse_id)
),
-- Gold after the next delivery, whose carrier and warehouse lines count only for new ids.
next_gold AS (
    SELECT
        s.*,
        if(c.carrier_id IS NULL, new_c.canonical_name, c.canonical_name) AS carrier_name,
        if(w.warehouse_id IS NULL, new_w.region, w.region) AS region
    FROM (
        SELECT * FROM cleaned_reports
        QUALIFY row_number() OVER (
            PARTITION BY shipment_id ORDER BY landed_at DESC, is_incoming DESC, arrival_no DESC) = 1
    ) AS s
    LEFT JOIN carriers AS c ON c.carrier_id = s.carrier_id
    LEFT JOIN offered_carriers AS new_c ON new_c.carrier_id = s.carrier_id
    LEFT JOIN warehouses AS w ON w.warehouse_id = s.warehouse_id
    LEFT JOIN offered_warehouses AS new_w ON new_w.warehouse_id = s.warehouse_id
)
