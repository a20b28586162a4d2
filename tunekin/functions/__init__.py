"""Column expressions. Everything here is evaluated row by row inside Spark's generated code."""
