SELECT a.request_id, m.product, m.mode, m.avg_rating, m.priority
FROM served_args a JOIN modes m ON lower(m.product) = a.product_arg
WHERE a.option = 3
