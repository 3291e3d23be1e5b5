"""Orchestration of full warehouse builds: layer ordering, the quality gate, and resuming builds."""
