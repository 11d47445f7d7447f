"""Models trained on the index.

Models with per-term or per-document parameters are kept as distributed tables, so they can use the
full vocabulary. Only fixed-size aggregates, such as a small Gram matrix, are collected to the driver.
"""
