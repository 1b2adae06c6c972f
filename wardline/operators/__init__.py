"""Reusable table operators (each a function over DataFrames or Columns)."""
