-- Monthly statistics of the distinct priced sales.
WITH sales AS (
    SELECT DISTINCT house_id, sale_date, price, sqft_living
    FROM house_sales WHERE isfinite(price) AND sqft_living IS NOT NULL
)
SELECT date_trunc('month', sale_date)::DATE AS month_start, count(*) AS n_sales,
       avg(price) AS mean_price, stddev_samp(price) AS stddev_price, min(price) AS min_price,
       max(price) AS max_price,
       CASE WHEN isfinite(corr(sqft_living, price)) THEN corr(sqft_living, price) END
           AS size_correlation
FROM sales
GROUP BY 1
