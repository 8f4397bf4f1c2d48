"""Structured Streaming jobs that incrementally update warehouse tables as data arrives.

Corrections can arrive months late and must still be applied, so no job uses a watermark. Each job
maintains aggregates that merge in any order, and a micro-batch updates only the affected periods.
Results do not depend on arrival order, micro-batch boundaries or restarts.
"""
