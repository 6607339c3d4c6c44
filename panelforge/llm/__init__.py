"""Operators that prepare training corpora: cleaning, deduplication, mixing, tokens and archives."""
