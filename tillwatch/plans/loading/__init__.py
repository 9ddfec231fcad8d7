"""Jobs that load new and corrected sales into warehouse tables."""
