"""Column expressions for timestamps, text, phone numbers, coordinates and strict JSON parsing."""
