"""End-to-end jobs: the daily run, restarts and backfills, and the named
jobs over a folder of warehouse tables."""
