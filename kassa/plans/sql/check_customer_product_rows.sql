WITH {shop},
found AS (
    SELECT 'shop_customers' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'chk_customers_email_shape' AS rule FROM c_dist WHERE NOT (email LIKE '%_@_%._%')
    UNION ALL SELECT 'shop_customers', CAST(customer_id AS VARCHAR), 'not_null_name' FROM c_dist WHERE name IS NULL
    UNION ALL SELECT 'shop_customers', CAST(customer_id AS VARCHAR), 'not_null_email' FROM c_dist WHERE email IS NULL
    UNION ALL SELECT 'shop_customers', CAST(customer_id AS VARCHAR), 'not_null_is_active' FROM c_dist WHERE is_active IS NULL
    UNION ALL SELECT 'shop_customers', CAST(customer_id AS VARCHAR), 'too_long_name' FROM c_dist WHERE length(name) > 100
    UNION ALL SELECT 'shop_customers', CAST(customer_id AS VARCHAR), 'too_long_email' FROM c_dist WHERE length(email) > 255
    UNION ALL SELECT 'shop_customers', CAST(customer_id AS VARCHAR), 'too_long_phone_number' FROM c_dist WHERE length(phone_number) > 20
    UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'chk_products_stock_non_negative' FROM p_dist WHERE stock_quantity < 0
    UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'chk_products_price_non_negative' FROM p_dist WHERE price < 0
    UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'chk_products_reorder_non_negative' FROM p_dist WHERE reorder_level < 0
    UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'not_null_name' FROM p_dist WHERE name IS NULL
    UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'not_null_price' FROM p_dist WHERE price IS NULL
    UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'not_null_stock_quantity' FROM p_dist WHERE stock_quantity IS NULL
    UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'not_null_reorder_level' FROM p_dist WHERE reorder_level IS NULL
    UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'too_long_name' FROM p_dist WHERE length(name) > 150
    UNION ALL SELECT 'shop_products', CAST(product_id AS VARCHAR), 'too_long_category' FROM p_dist WHERE length(category) > 50
)
SELECT DISTINCT table_name, row_key, rule FROM found
