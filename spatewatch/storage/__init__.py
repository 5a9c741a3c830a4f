"""Storage for scratch tables, job outputs and tables that support upserts."""
