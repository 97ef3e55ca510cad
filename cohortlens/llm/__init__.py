"""Operators for building training corpora: language, toxicity and licence
labels, near-duplicate and passage removal, benchmark decontamination,
tokenisation, sharding, web archives and vector search.

Each module holds one operator as a ``DataFrame -> DataFrame`` function;
``queries`` applies them to the corpus tables with their standing parameters.
"""
