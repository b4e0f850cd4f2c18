SELECT canonical_name AS carrier_name, min(stamp) AS copied_at
FROM (
    SELECT canonical_name, TIMESTAMP '2026-04-01' AS stamp FROM carrier_reports WHERE landed_at < TIMESTAMP '2026-04-01'
    QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY landed_at DESC, arrival_no DESC) = 1
    UNION ALL SELECT canonical_name, TIMESTAMP '2026-07-01' FROM carriers
)
WHERE canonical_name IS NOT NULL
GROUP BY canonical_name
