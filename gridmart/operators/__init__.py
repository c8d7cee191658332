"""Relational operators: versions, staging, assembly, quality, layout, merge, audits."""
