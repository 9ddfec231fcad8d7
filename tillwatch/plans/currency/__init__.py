"""Jobs that convert orders to the base currency."""
