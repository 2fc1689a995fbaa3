"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface, and a ready-made job ``(spark, data_dir)``
that applies it to a whole table:

- ``sharding``: pack documents into shards of equal bytes, tokens and rows.
- ``embedding_links``: link near-duplicate vectors by sorted projection passes.
- ``mixing``: mix sources to target weights by a low-discrepancy schedule.
- ``quality``: score document quality with a regularised quadratic discriminant.
- ``vector_search``: exact top-k inner products from an impact-ordered index.
- ``simhash``: group near-duplicate texts by SimHash fingerprints.
- ``licenses``: find licence notices by word-bigram overlap with templates.
- ``ppm``: score texts by prediction by partial matching.
- ``bpe``: encode and decode texts with a byte-pair vocabulary.
- ``urls``: filter URLs by rules and a character n-gram model.
- ``languages``: tell a text's language by rank-order n-gram profiles.
- ``conversations``: repair the order of roles in conversations at the least cost.
- ``spelling``: group words that differ by one letter.

``columns``, ``running`` and ``components`` are shared helpers.
"""
