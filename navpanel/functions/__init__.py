"""Column expressions shared by the jobs: dates, text clean-up and filing text."""
