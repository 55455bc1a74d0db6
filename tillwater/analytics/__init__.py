"""Analytics reports built on Silver that supplement the four Gold tables."""
