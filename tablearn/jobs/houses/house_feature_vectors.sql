-- Each usable sale as a sparse vector: six numbers, then three blocks without their rarest value.
WITH sales AS (
    SELECT house_id, sale_date, price AS label,
           [bedrooms, bathrooms, sqft_living, sqft_above / nullif(sqft_living, 0), floors,
            waterfront]::DOUBLE[] AS numbers,
           [condition_score, zipcode, grade]::VARCHAR[] AS categories
    FROM house_sales
    WHERE isfinite(price) AND len([x FOR x IN numbers IF isfinite(x)]) = 6
      AND list_count(categories) = 3
), counts AS (
    SELECT block, categories[block] AS value, count(*) AS n
    FROM (SELECT categories, unnest([1, 2, 3]) AS block FROM sales) GROUP BY ALL
), blocks AS (
    SELECT block, list({'block': block, 'value': value} ORDER BY n DESC, value)[:-2] AS terms
    FROM counts GROUP BY block
), layout AS (
    SELECT flatten(list(terms ORDER BY block)) AS terms FROM blocks
), dense AS (
    SELECT *, numbers || [(categories[t.block] = t.value)::DOUBLE FOR t IN terms] AS vector
    FROM (SELECT *, (SELECT terms FROM layout) AS terms FROM sales)
)
SELECT house_id, sale_date, label, len(vector)::INTEGER AS vector_size,
       list_where(range(len(vector)), [x != 0 FOR x IN vector])::INTEGER[] AS slots,
       [x FOR x IN vector IF x != 0] AS slot_values
FROM dense
