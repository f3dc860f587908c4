"""The core tables: organization dimension, invoice dates, daily fact and daily balances."""
