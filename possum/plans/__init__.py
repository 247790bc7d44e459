"""Multi-step jobs (loads, refreshes, change merges) and the named queries built on them."""
