"""Training-data operators: sharding, deduplication, filtering, scoring and tokenising of text corpora."""
