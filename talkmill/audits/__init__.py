"""Data quality checks for data that the permissive load would silently drop, null or duplicate."""
