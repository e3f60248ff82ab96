"""Column expressions: pure JVM-side building blocks, no Python UDFs."""
