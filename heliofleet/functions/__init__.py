"""Column expressions shared by the operators: arithmetic, date/time handling, name parsing and text conversion."""
