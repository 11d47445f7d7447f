"""Text preprocessing for language model training: extraction, filtering, deduplication and encoding.

Nothing else in the library depends on this package. Its operators share three conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Operators that add columns overwrite existing columns of the same name and pass all others through.
- ``drop_*`` operators return a subset of the input rows with exactly the input's columns.
"""
