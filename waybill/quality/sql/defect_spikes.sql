WITH flags AS (
    SELECT
        landed_at::DATE AS landed_date,
        clean_status = 'Pending' AS is_pending,
        unnest(['bad_ship_date', 'bad_delivery_date', 'delivery_before_ship', 'unknown_status',
            'bad_weight']) AS defect,
        unnest([
            (ship_date IS NULL) <> (shipped_on IS NULL), (delivery_date IS NULL) <> (delivered_on IS NULL),
            delivered_on < shipped_on, clean_status = 'NA', (weight IS NULL) <> (clean_weight IS NULL)
        ]) AS is_present
    FROM reports
),
kinds AS (
    SELECT landed_date, is_pending, defect, count(*) AS n, count(*) FILTER (is_present) AS found FROM flags GROUP BY ALL
),
days AS (
    SELECT landed_date, defect, sum(n)::BIGINT AS n_rows, sum(found)::BIGINT AS n_defective, sum(n * share) AS expected
    FROM kinds JOIN (SELECT defect, is_pending, median(found / n) AS share FROM kinds GROUP BY ALL)
        USING (defect, is_pending)
    GROUP BY ALL
)
SELECT landed_date, defect, n_rows, n_defective, expected / n_rows AS usual_share
FROM days
WHERE n_defective > greatest(2 * expected, expected + 5 * sqrt(expected + 1))
