"""Column expressions: the request-body grammar, lenient times, routing tests and JSON fields."""
