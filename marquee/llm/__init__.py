"""Text operators for preparing language-model training corpora.

Each module holds one operator over a DataFrame of documents (or web pages,
benchmark items, conversations) plus the job that applies it to a data folder.
"""
