"""Exact analytics that complement the data marts: trends, customers, products, shipping and market baskets."""
