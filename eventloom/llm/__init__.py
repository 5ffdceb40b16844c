"""Operations of training-data pipelines: deduplication, filtering, scanning, mixing, tokenization."""
