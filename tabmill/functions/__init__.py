"""Column expressions composed from Spark's built-in functions and evaluated in the JVM."""
