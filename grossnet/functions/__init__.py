"""Column expressions shared by the operators: fiscal calendar, money and text."""
