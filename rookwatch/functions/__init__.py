"""Column expressions for chess data. All of them run in the JVM."""
