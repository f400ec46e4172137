"""Column expressions shared by the dimensions, the fact and the reports.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage generated code.
"""
