"""Readers for the answer log, the level catalog export documents and the
learner account table."""
