"""Column functions: text splitting, n-grams, tokens, titles and SQL-registered functions."""
