"""Multi-step jobs: shared building blocks, ingest, exports and analyst packs."""
