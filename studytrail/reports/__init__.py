"""Activity reports: funnels, video viewing, messages, scores and attribution diagnostics."""
