SELECT date_text, parsed_date, count(*) AS n_values
FROM (SELECT unnest([ship_date, delivery_date]) AS date_text FROM raw_shipments) JOIN date_readings USING (date_text)
GROUP BY ALL
