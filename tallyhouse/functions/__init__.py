"""Column expressions. All use Spark's built-in functions and run in the JVM.

Most accept and compose Spark SQL strings, which need a single Py4J call. The Column API needs a
dozen calls per operator, and a load rebuilds its expressions for every delivery.
"""
