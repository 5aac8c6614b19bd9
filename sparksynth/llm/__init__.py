"""Operators that turn raw web text into training data: extraction, filters, deduplication, mixing, packing."""
