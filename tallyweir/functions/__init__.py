"""Column expressions for field parsing, time arithmetic, percent changes and text processing."""
