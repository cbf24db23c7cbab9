"""Representation, scoring, explanation and training of the flow models."""
