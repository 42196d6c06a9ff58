"""Column expressions for numbers, labels, CSV text and markup. All of them run inside the JVM."""
