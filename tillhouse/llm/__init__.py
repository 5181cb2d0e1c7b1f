"""Operators that turn a large text corpus into training data for language models.

They filter, deduplicate, mix, tokenize and pack documents, and search their embeddings. Nothing
else in the library depends on this package.

All operators handle ids the same way: rows with a null id are dropped, and the rest are
deduplicated by id (see :func:`tillhouse.llm.tables.deduplicate_by_id`). Only packing keeps
duplicate rows, because a mixture upsamples a document by repeating it. Extra columns are ignored.
"""
