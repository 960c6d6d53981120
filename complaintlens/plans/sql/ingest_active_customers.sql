SELECT product, month, active_customers FROM customers
