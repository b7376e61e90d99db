WITH fits AS (
    SELECT supplier_id, count(*) AS row_count, corr(invoiced_vs_quoted, high_temp) AS pearson,
           regr_slope(invoiced_vs_quoted, high_temp) AS per_degree,
           count(*) >= 3 AND count(DISTINCT high_temp) > 1 AND count(DISTINCT invoiced_vs_quoted) > 1 AS is_defined
    FROM {{invoice_weather}}
    WHERE high_temp BETWEEN -90 AND 60
    GROUP BY supplier_id
)
SELECT supplier_id, row_count, if(is_defined, pearson, NULL) AS correlation, if(is_defined, per_degree, NULL) AS slope
FROM fits
