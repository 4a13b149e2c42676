"""Operators: DataFrame -> DataFrame building blocks, column names as parameters."""
