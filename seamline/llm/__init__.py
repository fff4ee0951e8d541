"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

The operators take one of three tables: *documents*, with an integer ``doc_id`` and a ``text``; *pages*, with
``page_id``, ``url`` and ``html``; or *embeddings*, with ``vec_id`` and ``embedding``. They read only the columns
they specify, so extra columns may have any name. Intermediate tables are written to ``spark.checkpoint.dir``.
"""
