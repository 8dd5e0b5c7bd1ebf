"""Column expressions for timestamps, numbers and display labels."""
