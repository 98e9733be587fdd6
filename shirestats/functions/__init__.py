"""Builders for Spark SQL expression strings.

Every function takes expressions (usually column names) and returns one, so they can be composed,
defined before a session exists, and used in ``selectExpr``, ``where``, ``F.expr`` and
``spark.sql``. All expressions run in the JVM and return null instead of raising on invalid data.
"""
