"""Training-data operators: sharding, packing, tokens, near-duplicates, quality and more.

Nothing outside this subpackage imports it.
"""
