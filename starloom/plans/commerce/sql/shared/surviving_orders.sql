-- The clean orders whose customer is clean too.
-- uses: orders_clean, customers_clean
SELECT * FROM orders_clean SEMI JOIN customers_clean USING (customer_id)
