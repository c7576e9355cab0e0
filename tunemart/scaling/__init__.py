"""Utilities that keep sorting, ranking and joins distributed under key skew."""
