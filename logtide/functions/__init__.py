"""Column expressions shared by the operators. All use Spark built-in functions and support streaming DataFrames."""
