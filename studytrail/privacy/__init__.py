"""Student privacy: erasure requests and de-identification of shared data."""
