"""Text corpus preparation for language model training: archiving, extraction, filtering, mixing and encoding.

The rest of the library doesn't depend on this package.
"""
