"""Column expressions for text and numbers. All use built-in Spark functions and run in the JVM."""
