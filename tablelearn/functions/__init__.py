"""Scalar helper functions.

Most take and return SQL strings for ``selectExpr``, ``where`` or ``functions.expr``. They use only
built-in functions, and a large expression reaches the JVM in one Py4J call instead of hundreds.
"""
