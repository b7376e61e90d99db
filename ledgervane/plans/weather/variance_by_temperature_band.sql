SELECT (floor(high_temp / 5) * 5)::INT AS band_start, count(*) AS row_count,
       count(*) FILTER (invoiced_vs_quoted < 0) AS over_billed_count, sum(invoiced_vs_quoted) AS net_variance,
       avg(abs(invoiced_vs_quoted))::DOUBLE AS mean_abs_variance
FROM {{invoice_weather}}
WHERE high_temp BETWEEN -90 AND 60
GROUP BY ALL
