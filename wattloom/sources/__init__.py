"""I/O for CSV files, stored tables, journals and scratch storage."""
