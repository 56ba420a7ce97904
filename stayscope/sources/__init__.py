"""Reading raw files and tables, landing them to bronze, and publishing layer tables."""
