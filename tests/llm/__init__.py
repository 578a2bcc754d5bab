"""Tests for the operators that prepare text for LLM training."""
