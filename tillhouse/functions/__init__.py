"""Column expressions for text, dates and money. All use built-in Spark SQL functions and run in the JVM."""
