"""Column functions that clean and type cell text, as Column builders and as Spark SQL text."""
