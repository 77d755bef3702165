"""Column expressions for parsing and interpreting raw values. All of them run inside the JVM."""
