"""Data quality checks for rows that a load would reject or drop, and audits of the cleaning stages."""
