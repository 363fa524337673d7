"""Reading the shop's source tables and writing warehouse tables."""
