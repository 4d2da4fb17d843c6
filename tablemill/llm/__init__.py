"""Operators that turn a corpus of documents into training data for language models.

* Filtering: ``toxicity``, ``decontamination``.
* Deduplication: ``near_duplicates``, ``passages``.
* PII and secrets: ``personal_data``, ``secret_scan``.
* Tokenization and output: ``byte_bpe``, ``token_files``, ``sharding``.
* Vector search: ``neighbours``.

``queries`` applies each operator to the tables in a data directory. Nothing outside this package depends on it.
"""
