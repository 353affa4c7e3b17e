"""Jobs that prepare text corpora for training language models."""
