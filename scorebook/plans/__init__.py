"""End-to-end jobs: the shared build context and the named query jobs."""
