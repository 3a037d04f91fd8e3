"""Structured Streaming jobs: the fact feed, company-facts landings, KPI upkeep
and the quote snapshot.  Each stream checkpoints its progress; every sink write
is keyed by the landing batch or the micro-batch id, so a replayed micro-batch
replaces its own output instead of adding to it."""
