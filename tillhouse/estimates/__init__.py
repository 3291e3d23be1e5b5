"""Low-cost approximate aggregations with known error bounds, using sketches and sampling."""
