"""Operations of a training-data pipeline: tokenize, pack, deduplicate, filter, score and archive documents.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); ``reports`` holds the jobs that apply the operators with
production settings to the ``documents``, ``pages`` and ``embeddings`` tables.
"""
