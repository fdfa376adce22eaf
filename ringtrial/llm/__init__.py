"""Training-data operators: deduplication, filtering, formatting, packing and storage of text corpora."""
