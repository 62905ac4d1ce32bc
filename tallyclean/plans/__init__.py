"""End-to-end reports (``reports``) and one job per named query (``jobs``)."""
