"""Bet selection, settlement and reporting based on model probabilities and market odds."""
