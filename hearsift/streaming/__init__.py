"""Streaming versions of the load, enrichment and report jobs.

Late data must never be dropped, so watermarks cannot be used to evict state store entries. The jobs
keep their state in warehouse tables instead, and commit each micro-batch exactly once.
"""
