"""Column expressions shared by the operators: dates, bands and report text."""
