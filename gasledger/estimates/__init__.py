"""Small statistical models, fitted with Spark aggregates for all series at once."""
