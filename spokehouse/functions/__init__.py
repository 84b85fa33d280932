"""Column expressions shared by the jobs: money arithmetic and calendars."""
