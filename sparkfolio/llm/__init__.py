"""Preparing text and embeddings for language-model training.

One module per operation: secret scanning, exact and near de-duplication of documents and
embeddings, removal of repeated passages, toxicity and language classifiers, source mixing,
sequence packing, byte-level BPE, spelling variants, and the repair of conversations. Each has
an operator that takes a DataFrame; most have a job ``(spark, data_dir) -> DataFrame`` that
runs it over a whole table.
"""
