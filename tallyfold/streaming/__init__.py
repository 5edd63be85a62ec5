"""Streaming jobs whose results are independent of batch boundaries, arrival order and restarts."""
