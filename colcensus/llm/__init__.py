"""Text corpus preprocessing for model training: deduplication, filtering, tokenization and packing.

Each operator has its own module and works on any DataFrame; ``jobs`` applies them to the
sample tables. The rest of the library does not depend on this package.
"""
