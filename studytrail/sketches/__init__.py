"""Approximate metrics from bounded-size sketches, built in one pass with minimal shuffling."""
