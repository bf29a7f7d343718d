"""Jobs that prepare text corpora for training language models: cleaning, scoring, deduplication and packing."""
