"""Order line and header reports: price bands, bulk orders and open-order periods."""
