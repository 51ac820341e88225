"""Text corpus preparation for language model training: filtering, scrubbing and encoding.

Nothing else in the library depends on this package. See its ``README.md`` for an overview.
"""
