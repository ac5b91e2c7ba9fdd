"""End-to-end jobs that orchestrate the other packages and handle reads, writes and restarts."""
