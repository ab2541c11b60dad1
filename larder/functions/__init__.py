"""Column expressions shared by the operators: parsing, time and distance arithmetic."""
