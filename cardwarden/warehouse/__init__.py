"""Warehouse tables and the loads that merge staged rows into them."""
