"""Column expressions. All except the MinHash sketch are evaluated in the JVM."""
