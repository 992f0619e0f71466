"""Column expressions shared by the reports: exact arithmetic, calendar and labels."""
