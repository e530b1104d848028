"""Column expressions. All but `positions` are built from Spark functions and run in the JVM."""
