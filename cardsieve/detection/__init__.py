"""Fraud detection rules and features for individual transactions, cards and merchants."""
