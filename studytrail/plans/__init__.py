"""Bronze, silver and gold layer definitions, and the pipelines that build them."""
