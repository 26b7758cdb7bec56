"""Warehouse load jobs: one per layer, the daily pipeline that orchestrates them, and rebuilds from an archive."""
