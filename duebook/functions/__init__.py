"""Column expressions for dates, money, text and payments, using only Spark built-in functions."""
