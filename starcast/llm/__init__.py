"""Text preprocessing for language-model training: filtering, deduplication, encoding and sharding.

Nothing else in the library depends on this package.
"""
