"""Column expressions: flags, code lists, null-safe arithmetic, dates and rounding.

Everything here returns a ``Column`` built from built-in Spark functions, so
it stays inside whole-stage code generation.
"""
