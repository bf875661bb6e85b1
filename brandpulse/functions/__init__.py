"""Column expressions shared by the operators.  All run inside the JVM; none is a Python UDF."""

__all__ = [
]
