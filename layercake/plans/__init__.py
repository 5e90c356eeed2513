"""Composed plans: the layered model, the nightly run, backfills and reruns."""
