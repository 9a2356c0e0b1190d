"""Reports on sales, customers and baskets."""
