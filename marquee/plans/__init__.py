"""Whole jobs composed from the operators: cleaning, ratings, credits, features."""
