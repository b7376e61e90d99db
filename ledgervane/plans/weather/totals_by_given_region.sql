-- Reads the result of supplier_regions as a table, since no SQL states the clustering.
SELECT region_id, date_trunc('month', wx_date)::DATE AS invoice_month, count(*) AS row_count,
       sum(coalesce(amount_excluding_tax, 0)) AS invoiced_amount, sum(invoiced_vs_quoted) AS net_variance,
       avg(high_temp) AS mean_high
FROM {{invoice_weather}} JOIN supplier_regions ON zip = zip_code
WHERE high_temp BETWEEN -90 AND 60
GROUP BY ALL
