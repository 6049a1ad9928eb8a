"""Trades: minute reports, price alerts, bars, feed health and models."""
