"""Column expressions: text cleaning, labels, tokens, JSON messages, UTC time."""
