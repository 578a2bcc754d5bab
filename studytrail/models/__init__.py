"""Silver and gold models that transform raw logs into engagement per student and activity."""
