"""Distributed chargeback features, training, evaluation, registry and monitoring."""
