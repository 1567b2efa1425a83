"""Operators for preparing large text corpora: filtering, deduplication, privacy,
scoring, mixing, sharding, tokenising and vector search.  Nothing outside this
subpackage depends on it."""
