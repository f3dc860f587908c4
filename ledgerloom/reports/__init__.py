"""Reports on balances, payments, exchange rates and invoice relationships."""
