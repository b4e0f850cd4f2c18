SELECT region, transit_date, count(*) AS n_in_transit
FROM (SELECT *, DATE '2026-01-01' + unnest(range(181))::INTEGER AS transit_date FROM gold)
WHERE ship_date <= transit_date AND coalesce(transit_date < delivery_date, status = 'Pending')
GROUP BY ALL
