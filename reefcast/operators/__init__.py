"""DataFrame → DataFrame operators of the sales page and the product page."""
