"""End-to-end jobs: prepare, analyse, bundle, score and explain."""
