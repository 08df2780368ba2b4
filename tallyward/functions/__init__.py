"""Column expressions composed from Spark built-in functions.

Each function takes column names (or SQL expressions) and returns a Column. Invalid input yields null,
and results are independent of the session time zone and ANSI mode.
"""
