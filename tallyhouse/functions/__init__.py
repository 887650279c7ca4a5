"""Column expressions for codes, names, dates and numbers. All of them run inside the JVM."""
