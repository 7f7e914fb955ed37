"""Column expressions: value validation and decoding, labels, addresses, statistics."""
