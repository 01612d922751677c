"""End-to-end reports: each reads a folder of tables and returns a DataFrame."""
