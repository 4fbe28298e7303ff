"""Reading tables and CSV files, and publishing outputs."""
