"""Column expressions for money, time and rates. All of them run inside the JVM."""
