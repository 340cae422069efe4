"""Statistical models and entity resolution built on sales data."""
