SELECT
    r.landed_at,
    count(*) AS n_rows,
    count(*) - count(DISTINCT arrival_no) AS n_copies,
    count(DISTINCT arrival_no) FILTER (kind IS NULL) AS n_keyless,
    count(DISTINCT arrival_no) FILTER (kind = 'new') AS n_new,
    count(DISTINCT arrival_no) FILTER (kind = 'resent') AS n_resent,
    count(DISTINCT arrival_no) FILTER (kind = 'changed') AS n_changed
FROM raw_shipments r LEFT JOIN report_kinds USING (arrival_no)
GROUP BY r.landed_at
