"""Jobs that chain operators between stored tables: full refreshes, late data and reports."""
