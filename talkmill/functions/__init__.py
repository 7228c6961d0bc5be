"""Builders for scalar SQL expressions.

Each function takes and returns Spark SQL expression strings, so the same logic works on a plain
column or inside an array lambda, and always runs in the JVM.
"""
