"""Predictive models trained on historical data, and recommendations for open tasks."""
