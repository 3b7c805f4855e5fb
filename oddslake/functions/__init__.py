"""Scalar expression builders that take and return Spark SQL strings, for `selectExpr`, `where`, `expr` or raw SQL."""
