"""Preparation of language-model training data: filters, near-duplicate joins,
repeated-passage removal, benchmark decontamination, token packing, and a web
archive with its capture index.  Nothing outside this package imports it."""
