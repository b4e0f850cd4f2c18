WITH days AS (
    SELECT make_date(2026, unnest(range(2, 8)), 1) AS as_of
),
known AS (
    FROM days JOIN cleaned_reports ON landed_at < as_of AND NOT is_incoming
    QUALIFY row_number() OVER (PARTITION BY as_of, shipment_id ORDER BY landed_at DESC, arrival_no DESC) = 1
)
SELECT as_of, {plans/headline_measures}
FROM days LEFT JOIN (FROM known WHERE ship_date IS NOT NULL) USING (as_of)
GROUP BY as_of
