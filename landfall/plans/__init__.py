"""Multi-step batch jobs: backfill, direct landing, publishing, incremental merges."""
