"""Re-export of the Bloom filter shared by the corpus operators and the table operators."""

from seamline.operators.bloom import MAX_KEYS, with_bloom_test

__all__ = ["MAX_KEYS", "with_bloom_test"]
