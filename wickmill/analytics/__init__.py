"""Analytics tables derived from one-minute bars and stored bars."""
