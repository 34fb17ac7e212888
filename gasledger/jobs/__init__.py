"""Batch jobs that operate on a store. Each can be interrupted at any point and safely rerun."""
