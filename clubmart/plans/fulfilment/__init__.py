"""Fulfilment jobs for the logistics team: purchase completion and shipment planning."""
