SELECT * FROM $gold_product_sales
