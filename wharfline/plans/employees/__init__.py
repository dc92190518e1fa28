"""Employee analytics: salaries by department, reporting hierarchy and profiles."""
