"""Reading raw and staged flight data, and writing warehouse tables."""
