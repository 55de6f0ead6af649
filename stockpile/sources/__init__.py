"""Readers and writers for the library's tables and text files."""

from stockpile.sources.tables import read_listings, read_price_feed, read_prices, read_stock_lines, read_table

__all__ = ["read_listings", "read_price_feed", "read_prices", "read_stock_lines", "read_table"]
