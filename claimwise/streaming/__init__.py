"""Continuous ingestion of the claims feed into a stored star, and reports kept current
from it."""
