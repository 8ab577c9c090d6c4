"""End-to-end loads and the registered jobs."""
