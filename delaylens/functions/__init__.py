"""Column expressions: parsing, time, text and tail probabilities."""
