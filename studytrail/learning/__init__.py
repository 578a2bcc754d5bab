"""Models trained on the logs: predictions, segments, recommendations, themes and effects."""
