"""Predefined read-only queries over a data directory. Each takes `(spark, data_dir)`.

They pass the stored tables to the operators, which also accept custom window widths, thresholds and measures.
"""
