"""DataFrame operators: cleaning, dedup, order, splits, statistics, responses, tokenization."""
