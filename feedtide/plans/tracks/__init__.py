"""Reports for the owners of keyword subscriptions (tracks)."""
