"""Relational operators: numbering, records, cleaning, pairing and intervals."""
