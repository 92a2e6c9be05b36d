"""Batch jobs that combine sources and operators: ingest, warehouse load, serving and dashboard."""
