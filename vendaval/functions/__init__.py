"""Column expressions: text cleanup, lenient parsers, exact money arithmetic and CSV splitting."""
