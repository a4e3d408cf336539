"""Preparation of text collections for training language models.

Every module holds one operation on whole tables of documents, pages, vectors or
conversations, together with the job that applies it to a folder of tables.
"""
