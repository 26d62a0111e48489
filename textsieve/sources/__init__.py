"""Readers: workload tables and landed JSONL lines."""
