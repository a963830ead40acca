"""Column expressions for manually entered cells, CSV text and money, plus DataFrame helpers."""
