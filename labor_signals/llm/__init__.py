"""Operators that turn a raw corpus into training data for language models.

They work on *documents* (`doc_id`, `text`, and where needed `lang` and `source`), *embeddings*
(`vec_id`, `embedding`, `label`), *pages* (`html`) and *conversations* (`conv_id`, `turn`, `role`,
`text`). Nothing else in the library depends on them.
"""
