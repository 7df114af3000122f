"""Column expressions shared by the operators: geometry, times and status rules."""
