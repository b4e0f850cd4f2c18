"""Statistical models of transit time, failure, volume and warehouse similarity."""
