"""Scalar expression builders based on Spark's built-in functions.

Each function takes and returns Spark SQL strings, for use in ``selectExpr`` or ``functions.expr``::

    games.selectExpr(f"{boxscore.parse_clock_seconds('home_poss')} AS home_seconds")

The games table is wide and its expressions are deeply nested. A SQL string reaches the JVM in one Py4J call,
whereas the equivalent ``Column`` needs several calls per expression node.
"""
