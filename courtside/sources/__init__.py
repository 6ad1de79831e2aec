"""Reading the stored tables, request tables and landed responses."""
