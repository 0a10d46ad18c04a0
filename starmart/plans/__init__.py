"""Warehouse plans: dimensions, order rollups, the fact, reports and refresh jobs."""
