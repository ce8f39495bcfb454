"""Predictive models trained on historical sales."""
