-- Each sale's role, from two independent parts of the MD5 of its house's id.
SELECT house_id, sale_date,
       (('0x' || md5(house_id::VARCHAR)[1:8])::BIGINT % 10)::INTEGER AS bucket,
       (('0x' || md5(house_id::VARCHAR)[9:16])::BIGINT % 10)::INTEGER AS inner_bucket,
       CASE WHEN bucket >= 8 THEN 'holdout' WHEN inner_bucket >= 8 THEN 'validation'
            ELSE 'fit' END AS role
FROM house_sales
