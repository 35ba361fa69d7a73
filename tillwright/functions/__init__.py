"""Column expressions shared by the operators: screens, codes, text and clocks.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none runs Python per row.
"""
