"""Column expressions for filing data, built only from native Spark functions.

Like the native functions, they accept columns or column names and return a ``Column``.
"""
