"""Generic DataFrame operators parameterised by key, timestamp and measure columns."""
