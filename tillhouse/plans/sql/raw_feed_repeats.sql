-- Rows delivered more than once (all columns equal) per feed, with their number of copies.
SELECT 'customers' AS entity, file_name, file_row, _action, count(*) AS copies FROM raw_customers GROUP BY customer_id, name, city, signup_date, _action, changed_at, file_name, file_row HAVING count(*) > 1
UNION ALL
SELECT 'products' AS entity, file_name, file_row, _action, count(*) AS copies FROM raw_products GROUP BY product_id, product_name, category, price, _action, changed_at, file_name, file_row HAVING count(*) > 1
UNION ALL
SELECT 'orders' AS entity, file_name, file_row, _action, count(*) AS copies FROM raw_orders GROUP BY order_id, customer_id, order_date, total_amount, _action, changed_at, file_name, file_row HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS entity, file_name, file_row, _action, count(*) AS copies FROM raw_order_items GROUP BY order_item_id, order_id, product_id, quantity, _action, changed_at, file_name, file_row HAVING count(*) > 1
UNION ALL
SELECT 'user_activity' AS entity, file_name, file_row, _action, count(*) AS copies FROM raw_user_activity GROUP BY activity_id, customer_id, activity_type, activity_time, _action, changed_at, file_name, file_row HAVING count(*) > 1
