"""End-to-end cycles: ingest new posts, decide announcements, and the daily run."""
