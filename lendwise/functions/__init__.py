"""Column functions: text parsing, dates and the message format."""
