"""DataFrame operators: price indices, basket reshaping, profiling,
collection bookkeeping, development-index extraction and credit features."""
