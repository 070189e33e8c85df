"""Staging views, marts, insights, quality reports, loads, model build and export."""
