"""Column expressions: date-text validation and calendar attributes."""
