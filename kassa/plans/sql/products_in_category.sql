SELECT DISTINCT product_id, name, category, price, stock_quantity, reorder_level
FROM shop_products
WHERE strip_accents(lower(category)) = 'electronics'
