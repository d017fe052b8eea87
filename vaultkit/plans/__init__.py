"""Declarative models, whole-model loads, promotion, and the warehouse jobs."""
