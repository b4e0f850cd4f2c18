WITH named AS (
    SELECT carrier_id, folded, coalesce(rule_no, 0) AS winner FROM carriers WHERE carrier_name IS NOT NULL
)
SELECT
    rule_no,
    label AS canonical_name,
    (SELECT count(*) FROM named WHERE winner = r.rule_no) AS carriers_won,
    (SELECT count(*) FROM named WHERE winner < r.rule_no AND contains(folded, r.token)) AS carriers_lost,
    (SELECT count(*) FROM shipments JOIN named USING (carrier_id) WHERE winner = r.rule_no) AS n_shipments
FROM (FROM naming_rules UNION ALL SELECT 0, NULL, NULL) r
