"""Column expressions: text cleaning, URLs, slugs and fingerprints."""
