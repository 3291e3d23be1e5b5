"""Sales dashboard metrics, computed for a single selection or for all saved filters in one batch."""
