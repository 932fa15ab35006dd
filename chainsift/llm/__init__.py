"""Operators that prepare training text: quality rules, toxicity, near-duplicates, mixing,
packing, sharding, fingerprints, token counts, license scans and language-model scores."""
