"""Daily city weather pipeline, from raw JSON responses to a star schema and climate reports."""
