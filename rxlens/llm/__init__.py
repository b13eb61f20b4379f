"""Training-data operators: filtering, deduplication, privacy, packing and archives of text corpora."""
