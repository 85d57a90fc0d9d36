"""Training-data operators: filtering, de-duplication, tokenising and packing of text corpora."""
