"""DataFrame → DataFrame jobs of the warehouse, grouped by the dataset they produce."""
