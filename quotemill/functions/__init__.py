"""Column expressions and window definitions. All of them run in the JVM."""
