SELECT
    window_start,
    count(*) AS n_rows,
    count(*) FILTER (shipment_id IS NULL) AS n_keyless,
    count(*) FILTER (
        (ship_date IS NULL) <> (shipped_on IS NULL)
            OR (delivery_date IS NULL) <> (delivered_on IS NULL)) AS n_bad_dates,
    count(*) FILTER (clean_status = 'NA') AS n_unknown_status,
    count(weight) - count(clean_weight) AS n_bad_weights
FROM (SELECT *, (landed_at::DATE - unnest([0, 1]))::TIMESTAMP AS window_start FROM reports)
GROUP BY window_start
