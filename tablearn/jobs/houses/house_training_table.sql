-- Every sale's label and features, with the first of them that no model could use.
WITH sales AS (
    SELECT house_id, sale_date, CASE WHEN isfinite(price) THEN price END AS label, bedrooms,
           CASE WHEN isfinite(bathrooms) THEN bathrooms END AS bathrooms, sqft_living,
           sqft_above / nullif(sqft_living, 0) AS sqft_above_percent,
           CASE WHEN isfinite(floors) THEN floors END AS floors,
           waterfront, condition_score, zipcode, grade
    FROM house_sales
)
SELECT *, CASE WHEN label IS NULL THEN 'label'
               WHEN bedrooms IS NULL THEN 'bedrooms'
               WHEN bathrooms IS NULL THEN 'bathrooms'
               WHEN sqft_living IS NULL THEN 'sqft_living'
               WHEN sqft_above_percent IS NULL THEN 'sqft_above_percent'
               WHEN floors IS NULL THEN 'floors'
               WHEN waterfront IS NULL THEN 'waterfront'
               WHEN condition_score IS NULL THEN 'condition_score'
               WHEN zipcode IS NULL THEN 'zipcode'
               WHEN grade IS NULL THEN 'grade' END AS reject_reason
FROM sales
