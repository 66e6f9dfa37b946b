SELECT * FROM ${product_week_base}
