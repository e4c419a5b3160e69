"""Pluggable models: text encoders, justification generators, classifiers and vector codecs."""
