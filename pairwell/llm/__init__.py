"""Text preprocessing for LLM training: extraction, filtering, deduplication, scrubbing and tokenization."""
