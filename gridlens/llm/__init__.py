"""Training-corpus preparation: quality, language, duplicates, leaks, mixing, extraction and token files."""
