SELECT DISTINCT * FROM product_imports
