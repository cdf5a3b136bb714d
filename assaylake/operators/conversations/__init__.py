"""Reconstruct turns, responses, tool exchanges and threads from a research assistant's request and event logs."""
